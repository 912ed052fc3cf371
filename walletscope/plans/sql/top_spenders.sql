WITH totals AS (
    SELECT u.customer_id, CAST(SUM(u.charged_amount) AS BIGINT) AS total_amount, COUNT(*) AS num_trans
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
    GROUP BY u.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, customer_id) AS INTEGER) AS position,
       customer_id, total_amount, num_trans
FROM totals ORDER BY position LIMIT 10
