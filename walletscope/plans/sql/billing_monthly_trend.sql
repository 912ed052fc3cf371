SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
       CAST(month(f.transaction_time) AS INTEGER) AS month,
       strftime(f.transaction_time, '%Y%m') AS time_calendar,
       COUNT(f.transaction_id) AS number_trans
FROM fact_transaction_2019 f
JOIN dim_scenario s ON f.scenario_id = s.scenario_id
WHERE f.status_id = 1 AND s.category = 'Billing'
GROUP BY 1, 2, 3
ORDER BY year, month
