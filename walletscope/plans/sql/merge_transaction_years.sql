SELECT * FROM fact_transaction_2019
WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_transaction_2020)
UNION
SELECT * FROM fact_transaction_2020
