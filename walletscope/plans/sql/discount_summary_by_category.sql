SELECT s.category, CAST(SUM(u.original_price) AS BIGINT) AS total_original,
       CAST(SUM(COALESCE(u.discount_value, 0)) AS BIGINT) AS total_discount,
       CAST(SUM(u.charged_amount) AS BIGINT) AS total_charged,
       CASE WHEN SUM(u.original_price) <> 0
            THEN CAST(SUM(COALESCE(u.discount_value, 0)) AS DOUBLE) / CAST(SUM(u.original_price) AS DOUBLE) END AS discount_rate
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND s.transaction_type = 'Payment'
GROUP BY s.category
ORDER BY total_charged DESC NULLS LAST, category ASC NULLS FIRST
