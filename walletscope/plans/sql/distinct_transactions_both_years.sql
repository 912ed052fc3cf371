SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020
