SELECT u.scenario_id, s.transaction_type, s.category, s.sub_category,
       COUNT(*) AS num_trans, COUNT(*) FILTER (WHERE u.status_id <> 1) AS num_failed,
       COUNT(*) FILTER (WHERE u.status_id <> 1) / COUNT(*) AS failure_rate
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
GROUP BY 1, 2, 3, 4
ORDER BY num_trans DESC, scenario_id ASC NULLS FIRST
