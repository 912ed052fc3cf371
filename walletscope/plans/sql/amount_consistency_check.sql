SELECT source_table, transaction_id, original_price, discount_value, charged_amount,
       charged_amount - (original_price - COALESCE(discount_value, 0)) AS difference
FROM (SELECT 'fact_transaction_2019' AS source_table, 2019 AS table_year, * FROM fact_transaction_2019 UNION ALL SELECT 'fact_transaction_2020', 2020, * FROM fact_transaction_2020) t
WHERE original_price IS NOT NULL AND charged_amount IS NOT NULL
  AND charged_amount <> original_price - COALESCE(discount_value, 0)
