SELECT date_trunc('hour', u.transaction_time) AS window_start,
       date_trunc('hour', u.transaction_time) + INTERVAL 1 HOUR AS window_end,
       s.transaction_type, COUNT(*) AS num_trans, COUNT(DISTINCT u.customer_id) AS num_customers,
       CAST(SUM(u.charged_amount) AS BIGINT) AS total_amount
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1
GROUP BY 1, 2, 3
