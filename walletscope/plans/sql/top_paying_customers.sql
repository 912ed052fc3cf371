SELECT f.customer_id,
       COUNT(f.transaction_id) AS num_trans,
       COUNT(DISTINCT f.scenario_id) AS num_scen,
       COUNT(DISTINCT s.category) AS num_category,
       CAST(SUM(f.charged_amount) AS BIGINT) AS total_amount
FROM fact_transaction_2019 f
JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
GROUP BY f.customer_id
ORDER BY num_trans DESC, f.customer_id ASC NULLS FIRST
LIMIT 10
