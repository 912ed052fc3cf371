SELECT CAST(dayofweek(transaction_time) + 1 AS INTEGER) AS weekday, CAST(hour(transaction_time) AS INTEGER) AS hour,
       COUNT(*) AS num_trans, COUNT(DISTINCT customer_id) AS num_customers
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id = 1
GROUP BY 1, 2 ORDER BY weekday, hour
