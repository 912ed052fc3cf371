WITH tagged AS (SELECT 'fact_transaction_2019' AS source_table, 2019 AS table_year, * FROM fact_transaction_2019 UNION ALL SELECT 'fact_transaction_2020', 2020, * FROM fact_transaction_2020),
counts AS (
    SELECT source_table,
           COUNT(*) AS total_rows,
           COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           COUNT(*) FILTER (WHERE scenario_id IS NULL) AS null_scenario,
           COUNT(*) FILTER (WHERE scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM dim_scenario)) AS unknown_scenario,
           COUNT(*) FILTER (WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM dim_status)) AS unknown_status,
           COUNT(*) FILTER (WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM dim_platform)) AS unknown_platform,
           COUNT(*) FILTER (WHERE payment_channel_id IS NOT NULL AND payment_channel_id NOT IN (SELECT payment_channel_id FROM dim_payment_channel)) AS unknown_channel,
           COUNT(*) FILTER (WHERE charged_amount IS NULL) AS null_amount,
           COUNT(*) FILTER (WHERE charged_amount < 0) AS negative_amount,
           COUNT(*) FILTER (WHERE original_price IS NOT NULL AND charged_amount IS NOT NULL
                            AND charged_amount <> original_price - COALESCE(discount_value, 0)) AS amount_mismatch,
           COUNT(*) FILTER (WHERE year(transaction_time) <> table_year) AS outside_year,
           COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tagged t2 WHERE t2.source_table = tagged.source_table)) AS repeated_row
    FROM tagged GROUP BY source_table
)
UNPIVOT counts ON total_rows, null_customer, null_scenario, unknown_scenario, unknown_status, unknown_platform,
    unknown_channel, null_amount, negative_amount, amount_mismatch, outside_year, repeated_row
INTO NAME rule VALUE violations
