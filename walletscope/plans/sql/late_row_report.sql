SELECT 'fact_transaction_2019' AS source_table, transaction_id, customer_id, status_id, transaction_time,
       transaction_id IN (SELECT transaction_id FROM fact_transaction_2020) AS in_other_table
FROM fact_transaction_2019 WHERE year(transaction_time) <> 2019
UNION ALL
SELECT 'fact_transaction_2020', transaction_id, customer_id, status_id, transaction_time,
       transaction_id IN (SELECT transaction_id FROM fact_transaction_2019)
FROM fact_transaction_2020 WHERE year(transaction_time) <> 2020
