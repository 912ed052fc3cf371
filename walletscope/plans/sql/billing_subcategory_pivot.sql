SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
       CAST(month(f.transaction_time) AS INTEGER) AS month,
       CAST(COUNT(*) FILTER (WHERE s.sub_category = 'Electricity') AS BIGINT) AS electricity_trans,
       CAST(COUNT(*) FILTER (WHERE s.sub_category = 'Internet') AS BIGINT) AS internet_trans,
       CAST(COUNT(*) FILTER (WHERE s.sub_category = 'Water') AS BIGINT) AS water_trans
FROM fact_transaction_2019 f
JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2
ORDER BY year, month
