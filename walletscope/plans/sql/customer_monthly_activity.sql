SELECT u.customer_id, CAST(year(u.transaction_time) AS INTEGER) AS year, CAST(month(u.transaction_time) AS INTEGER) AS month,
       COUNT(*) AS num_trans, COUNT(*) FILTER (WHERE s.transaction_type = 'Payment') AS num_payments,
       COUNT(DISTINCT CAST(u.transaction_time AS DATE)) AS active_days,
       CAST(SUM(u.charged_amount) FILTER (WHERE s.transaction_type = 'Payment') AS BIGINT) AS payment_amount
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND u.customer_id IS NOT NULL
GROUP BY 1, 2, 3
