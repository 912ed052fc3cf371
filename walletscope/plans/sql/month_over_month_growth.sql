WITH monthly AS (
    SELECT s.category, CAST(year(u.transaction_time) AS INTEGER) AS year,
           CAST(month(u.transaction_time) AS INTEGER) AS month, COUNT(*) AS num_trans
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY 1, 2, 3
)
SELECT m.category, m.year, m.month, m.num_trans, p.num_trans AS prev_num_trans,
       m.num_trans / p.num_trans - 1 AS growth_rate
FROM monthly m LEFT JOIN monthly p
  ON m.category IS NOT DISTINCT FROM p.category
 AND make_date(p.year, p.month, 1) + INTERVAL 1 MONTH = make_date(m.year, m.month, 1)
ORDER BY m.category ASC NULLS FIRST, m.year, m.month
