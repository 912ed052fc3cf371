WITH monthly AS (
    SELECT s.category, CAST(year(u.transaction_time) AS INTEGER) AS year,
           CAST(month(u.transaction_time) AS INTEGER) AS month, CAST(SUM(u.charged_amount) AS BIGINT) AS total_amount
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY 1, 2, 3
), based AS (
    SELECT *, FIRST_VALUE(total_amount) OVER (PARTITION BY category ORDER BY year, month) AS base_amount FROM monthly
)
SELECT category, year, month, total_amount, base_amount,
       CASE WHEN base_amount <> 0 THEN CAST(total_amount AS DOUBLE) / base_amount - 1 END AS index_change
FROM based ORDER BY category ASC NULLS FIRST, year, month
