WITH totals AS (
    SELECT s.category, f.customer_id, CAST(SUM(f.charged_amount) AS BIGINT) AS total_amount
    FROM fact_transaction_2019 f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment' AND f.customer_id IS NOT NULL AND s.category IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_amount DESC NULLS LAST, customer_id) AS position
    FROM totals
)
SELECT category, CAST(position AS INTEGER) AS position, customer_id, total_amount FROM ranked WHERE position <= 3
