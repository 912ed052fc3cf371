WITH weekly AS (
    SELECT CAST(year(u.transaction_time) AS INTEGER) AS year,
           CAST((dayofyear(u.transaction_time) + dayofweek(date_trunc('year', u.transaction_time)) - 1) // 7 + 1 AS INTEGER) AS week,
           COUNT(DISTINCT u.customer_id) AS num_customers
    FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) u
    JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.sub_category IN ('Electricity', 'Internet', 'Water')
    GROUP BY 1, 2
)
SELECT year, week, num_customers,
       CAST(SUM(num_customers) OVER (PARTITION BY year ORDER BY week) AS BIGINT) AS rolling_users
FROM weekly
