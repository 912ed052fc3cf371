SELECT u.customer_id, MIN(u.transaction_time) AS first_time, MAX(u.transaction_time) AS last_time,
       CAST(date_diff('day', CAST(MIN(u.transaction_time) AS DATE), CAST(MAX(u.transaction_time) AS DATE)) AS INTEGER) AS tenure_days,
       COUNT(DISTINCT date_trunc('month', u.transaction_time)) AS active_months,
       COUNT(*) AS num_trans,
       CAST(SUM(u.charged_amount) FILTER (WHERE s.transaction_type = 'Payment') AS BIGINT) AS payment_amount
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND u.customer_id IS NOT NULL
GROUP BY u.customer_id
