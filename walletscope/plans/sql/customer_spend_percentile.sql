WITH totals AS (
    SELECT f.customer_id, CAST(SUM(f.charged_amount) AS BIGINT) AS total_amount
    FROM fact_transaction_2019 f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY f.customer_id
), ranked AS (
    SELECT *, percent_rank() OVER (ORDER BY total_amount ASC NULLS FIRST) AS pct_rank FROM totals
)
SELECT customer_id, total_amount, pct_rank, CAST(least(floor(pct_rank * 10) + 1, 10) AS INTEGER) AS decile
FROM ranked
