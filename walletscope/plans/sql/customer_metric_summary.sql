WITH profiles AS (
    SELECT f.customer_id,
           COUNT(f.transaction_id) AS num_trans,
           COUNT(DISTINCT f.scenario_id) AS num_scen,
           COUNT(DISTINCT s.category) AS num_category,
           SUM(f.charged_amount) AS total_amount
    FROM fact_transaction_2019 f
    JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY f.customer_id
)
SELECT 'The number of transaction' AS metric, CAST(MIN(num_trans) AS BIGINT) AS min_value,
       CAST(MAX(num_trans) AS BIGINT) AS max_value,
       CAST(SUM(num_trans) // COUNT(num_trans) AS DOUBLE) AS avg_value
FROM profiles
UNION ALL
SELECT 'The number of scenarios', CAST(MIN(num_scen) AS BIGINT), CAST(MAX(num_scen) AS BIGINT),
       CAST(SUM(num_scen) // COUNT(num_scen) AS DOUBLE)
FROM profiles
UNION ALL
SELECT 'The number of categories', CAST(MIN(num_category) AS BIGINT), CAST(MAX(num_category) AS BIGINT),
       CAST(SUM(num_category) // COUNT(num_category) AS DOUBLE)
FROM profiles
UNION ALL
SELECT 'The total charged amount', CAST(MIN(total_amount) AS BIGINT), CAST(MAX(total_amount) AS BIGINT),
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(total_amount)
FROM profiles
