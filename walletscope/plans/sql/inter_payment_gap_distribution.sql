WITH days AS (
    SELECT DISTINCT u.customer_id, CAST(u.transaction_time AS DATE) AS d
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
), gaps AS (
    SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM days
)
SELECT CAST(gap AS INTEGER) AS gap_days, COUNT(*) AS num_gaps, COUNT(DISTINCT customer_id) AS num_customers
FROM gaps WHERE gap IS NOT NULL GROUP BY gap ORDER BY gap_days
