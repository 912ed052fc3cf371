WITH monthly AS (
    SELECT CAST(year(u.transaction_time) AS INTEGER) AS year,
           CAST(month(u.transaction_time) AS INTEGER) AS month,
           COUNT(DISTINCT u.customer_id) AS num_customers
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u
    JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.sub_category IN ('Electricity', 'Internet', 'Water')
    GROUP BY 1, 2
), based AS (
    SELECT *, FIRST_VALUE(num_customers) OVER (ORDER BY year, month) AS starting_point FROM monthly
), bp AS (
    SELECT *, (20000 * (num_customers - starting_point) + sign(num_customers - starting_point) * starting_point)
              // (2 * starting_point) AS bp
    FROM based
)
SELECT year, month, num_customers, starting_point, CASE WHEN bp < 0 THEN '-' ELSE '' END || format('{:,}', abs(bp) // 100) || '.' || lpad(CAST(abs(bp) % 100 AS VARCHAR), 2, '0') || '%' AS difference_pct
FROM bp
ORDER BY year, month
