WITH tagged AS (SELECT 'fact_transaction_2019' AS source_table, 2019 AS table_year, * FROM fact_transaction_2019 UNION ALL SELECT 'fact_transaction_2020', 2020, * FROM fact_transaction_2020),
ids AS (
    SELECT transaction_id, COUNT(*) AS row_count, CAST(COUNT(DISTINCT source_table) AS INTEGER) AS num_tables,
           COUNT(DISTINCT status_id) > 1 AS status_changed
    FROM tagged GROUP BY transaction_id HAVING COUNT(*) >= 2
), versions AS (
    SELECT transaction_id, COUNT(*) AS versions
    FROM (SELECT DISTINCT transaction_id, customer_id, scenario_id, payment_channel_id, promotion_id, platform_id, status_id, original_price, discount_value, charged_amount, transaction_time FROM tagged) GROUP BY transaction_id
)
SELECT i.transaction_id, i.row_count, v.versions, i.num_tables, i.status_changed
FROM ids i JOIN versions v USING (transaction_id)
