SELECT CAST(year(u.transaction_time) AS INTEGER) AS year, CAST(month(u.transaction_time) AS INTEGER) AS month,
       COUNT(*) AS num_payments,
       COUNT(*) FILTER (WHERE u.promotion_id IS NOT NULL) AS num_promoted,
       COUNT(*) FILTER (WHERE u.promotion_id IS NOT NULL) / COUNT(*) AS promoted_share,
       CAST(COALESCE(SUM(u.discount_value) FILTER (WHERE u.promotion_id IS NOT NULL), 0) AS BIGINT) AS total_discount,
       COUNT(DISTINCT u.promotion_id) AS num_promotions
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND s.transaction_type = 'Payment'
GROUP BY 1, 2 ORDER BY year, month
