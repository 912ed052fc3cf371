WITH monthly AS (
    SELECT CAST(year(u.transaction_time) AS INTEGER) AS year, CAST(month(u.transaction_time) AS INTEGER) AS month,
           CAST(COALESCE(SUM(u.charged_amount), 0) AS BIGINT) AS total_amount
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY 1, 2
)
SELECT year, month, total_amount,
       CAST(SUM(total_amount) OVER (PARTITION BY year ORDER BY month) AS BIGINT) AS cumulative_amount
FROM monthly ORDER BY year, month
