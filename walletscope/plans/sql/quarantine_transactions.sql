WITH tagged AS (SELECT 'fact_transaction_2019' AS source_table, 2019 AS table_year, * FROM fact_transaction_2019 UNION ALL SELECT 'fact_transaction_2020', 2020, * FROM fact_transaction_2020)
SELECT source_table, transaction_id, customer_id, scenario_id, payment_channel_id, promotion_id, platform_id, status_id, original_price, discount_value, charged_amount, transaction_time,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN scenario_id IS NULL THEN 'null_scenario'
            WHEN scenario_id NOT IN (SELECT scenario_id FROM dim_scenario) THEN 'unknown_scenario'
            WHEN charged_amount IS NULL THEN 'null_amount' END AS reason
FROM tagged
WHERE customer_id IS NULL OR scenario_id IS NULL OR charged_amount IS NULL
   OR scenario_id NOT IN (SELECT scenario_id FROM dim_scenario)
