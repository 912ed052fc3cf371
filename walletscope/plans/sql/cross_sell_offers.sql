WITH used AS (
    SELECT DISTINCT customer_id, lower(trim(sub_category)) AS product
    FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020)
    JOIN dim_scenario USING (scenario_id)
    WHERE status_id = 1 AND transaction_type = 'Payment' AND customer_id IS NOT NULL
      AND trim(sub_category) <> ''
), users AS (
    SELECT product, count(*) AS users FROM used GROUP BY product
), both_used AS (
    SELECT a.product, b.product AS other, count(*) AS customers
    FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.product <> b.product
    GROUP BY ALL
), similar_products AS (
    SELECT p.product, p.other, p.customers / sqrt(CAST(a.users AS DOUBLE) * b.users) AS similarity
    FROM both_used p JOIN users a ON a.product = p.product JOIN users b ON b.product = p.other
), scores AS (
    SELECT u.customer_id, s.other AS product, round(sum(s.similarity), 6) AS score
    FROM used u JOIN similar_products s ON s.product = u.product
    WHERE NOT EXISTS (SELECT 1 FROM used o WHERE o.customer_id = u.customer_id AND o.product = s.other)
    GROUP BY ALL
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS INTEGER) AS position,
       product, score
FROM scores WHERE score > 0
QUALIFY position <= 3
