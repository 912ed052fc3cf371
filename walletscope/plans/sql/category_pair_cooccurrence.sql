WITH used AS (
    SELECT DISTINCT f.customer_id, s.category
    FROM fact_transaction_2019 f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment' AND f.customer_id IS NOT NULL AND s.category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS num_customers
FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.category COLLATE "binary" < b.category COLLATE "binary"
GROUP BY 1, 2
