SELECT CAST(year(u.transaction_time) AS INTEGER) AS year,
       CAST((dayofyear(u.transaction_time) + dayofweek(date_trunc('year', u.transaction_time)) - 1) // 7 + 1 AS INTEGER) AS week,
       s.transaction_type, COUNT(*) AS num_trans, COUNT(DISTINCT u.customer_id) AS num_customers,
       CAST(SUM(u.charged_amount) AS BIGINT) AS total_amount
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1
GROUP BY 1, 2, 3 ORDER BY year, week, transaction_type ASC NULLS FIRST
