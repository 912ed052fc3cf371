SELECT u.customer_id, COUNT(*) AS num_trans, COUNT(DISTINCT u.scenario_id) AS num_scen,
       COUNT(DISTINCT s.category) AS num_category, CAST(SUM(u.charged_amount) AS BIGINT) AS total_amount,
       MIN(u.transaction_time) AS first_time, MAX(u.transaction_time) AS last_time
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND s.transaction_type = 'Payment'
GROUP BY u.customer_id
