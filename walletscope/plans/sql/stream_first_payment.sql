WITH payments AS (
    SELECT u.customer_id, u.transaction_id, u.transaction_time, u.scenario_id, s.category, s.sub_category,
           u.charged_amount,
           row_number() OVER (PARTITION BY u.customer_id
                              ORDER BY u.transaction_time, u.transaction_id, u.charged_amount NULLS LAST) AS rn
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND u.customer_id IS NOT NULL AND s.transaction_type = 'Payment'
)
SELECT customer_id, transaction_id, transaction_time, scenario_id, category, sub_category, charged_amount
FROM payments WHERE rn = 1
