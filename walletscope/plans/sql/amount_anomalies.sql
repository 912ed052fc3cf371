WITH payments AS (
    SELECT u.transaction_id, u.customer_id, u.transaction_time, u.charged_amount
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
      AND u.charged_amount IS NOT NULL
), stats AS (
    SELECT customer_id, AVG(charged_amount) AS customer_mean, stddev_pop(charged_amount) AS customer_std
    FROM payments GROUP BY customer_id HAVING COUNT(*) >= 5
)
SELECT p.transaction_id, p.customer_id, p.transaction_time, p.charged_amount, s.customer_mean, s.customer_std
FROM payments p JOIN stats s USING (customer_id)
WHERE p.charged_amount > s.customer_mean + 3 * s.customer_std
