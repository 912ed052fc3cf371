SELECT DISTINCT transaction_id, customer_id, scenario_id, payment_channel_id, promotion_id, platform_id, status_id, original_price, discount_value, charged_amount, transaction_time, CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) u
WHERE customer_id IS NOT NULL AND charged_amount IS NOT NULL
  AND scenario_id IN (SELECT scenario_id FROM dim_scenario)
