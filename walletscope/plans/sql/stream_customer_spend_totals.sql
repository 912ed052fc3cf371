SELECT customer_id, COUNT(*) AS num_trans, CAST(SUM(charged_amount) AS BIGINT) AS total_amount,
       MIN(transaction_time) AS first_time, MAX(transaction_time) AS last_time
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id = 1 AND customer_id IS NOT NULL
GROUP BY customer_id
