WITH payments AS (
    SELECT u.customer_id, u.transaction_time, u.transaction_id, s.category
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
), ordered AS (
    SELECT category AS from_category,
           lead(category) OVER w AS to_category,
           lead(transaction_id) OVER w AS next_id
    FROM payments
    WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_time, transaction_id, category ASC NULLS FIRST)
)
SELECT from_category, to_category, COUNT(*) AS num_transitions
FROM ordered WHERE next_id IS NOT NULL GROUP BY 1, 2
