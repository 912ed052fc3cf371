WITH pays AS (
    SELECT DISTINCT u.*
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
), spend AS (
    SELECT year(transaction_time) AS year, customer_id, SUM(charged_amount) AS spend
    FROM pays WHERE year(transaction_time) IN (2019, 2020)
    GROUP BY 1, 2 HAVING SUM(charged_amount) IS NOT NULL
), ranked AS (
    SELECT year, spend,
           row_number() OVER (PARTITION BY year ORDER BY spend) AS asc_pos,
           row_number() OVER (PARTITION BY year ORDER BY spend DESC) AS desc_pos,
           COUNT(*) OVER (PARTITION BY year) AS n
    FROM spend
)
SELECT year, COUNT(*) AS num_customers, CAST(SUM(spend) AS BIGINT) AS total_amount,
       SUM(CASE WHEN desc_pos <= ceil(0.01 * n) THEN spend END) / SUM(spend) AS top_1pct_share,
       SUM(CASE WHEN desc_pos <= ceil(0.10 * n) THEN spend END) / SUM(spend) AS top_10pct_share,
       SUM(CASE WHEN desc_pos <= ceil(0.20 * n) THEN spend END) / SUM(spend) AS top_20pct_share,
       2.0 * SUM(asc_pos * spend) / (COUNT(*) * SUM(spend)) - (COUNT(*) + 1.0) / COUNT(*) AS gini
FROM ranked GROUP BY year ORDER BY year
