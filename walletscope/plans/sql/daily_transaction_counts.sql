SELECT CAST(transaction_time AS DATE) AS date, COUNT(*) AS num_trans,
       COUNT(DISTINCT customer_id) AS num_customers, CAST(SUM(charged_amount) AS BIGINT) AS total_amount
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id = 1 GROUP BY 1 ORDER BY date
