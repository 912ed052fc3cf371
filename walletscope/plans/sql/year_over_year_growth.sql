SELECT s.category, CAST(month(u.transaction_time) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE year(u.transaction_time) = 2019) AS trans_2019,
       COUNT(*) FILTER (WHERE year(u.transaction_time) = 2020) AS trans_2020,
       CASE WHEN COUNT(*) FILTER (WHERE year(u.transaction_time) = 2019) > 0
            THEN COUNT(*) FILTER (WHERE year(u.transaction_time) = 2020)
                 / COUNT(*) FILTER (WHERE year(u.transaction_time) = 2019) - 1 END AS growth_rate
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND year(u.transaction_time) IN (2019, 2020)
GROUP BY 1, 2
ORDER BY category ASC NULLS FIRST, month
