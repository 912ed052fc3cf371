WITH payments AS (
    SELECT u.customer_id, u.transaction_time, u.transaction_id, u.scenario_id, s.category, s.sub_category,
           row_number() OVER (PARTITION BY u.customer_id
                              ORDER BY u.transaction_time, u.transaction_id, u.scenario_id NULLS LAST) AS rn
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
)
SELECT category, sub_category, COUNT(*) AS num_customers
FROM payments WHERE rn = 1
GROUP BY 1, 2
ORDER BY num_customers DESC, category ASC NULLS FIRST, sub_category ASC NULLS FIRST
