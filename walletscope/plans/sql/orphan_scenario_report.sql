SELECT scenario_id, COUNT(*) AS num_rows, COUNT(DISTINCT customer_id) AS num_customers,
       MIN(transaction_time) AS first_time, MAX(transaction_time) AS last_time,
       COUNT(*) FILTER (WHERE status_id = 1) AS num_successful
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) u
WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM dim_scenario)
GROUP BY scenario_id
ORDER BY num_rows DESC, scenario_id
