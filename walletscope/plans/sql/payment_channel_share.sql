WITH grouped AS (
    SELECT c.payment_method, COUNT(*) AS num_trans, CAST(SUM(f.charged_amount) AS BIGINT) AS total_amount
    FROM fact_transaction_2019 f
    JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY c.payment_method
), bp AS (
    SELECT *, CAST(SUM(num_trans) OVER () AS BIGINT) AS total_num_trans,
           (20000 * num_trans + SUM(num_trans) OVER ()) // (2 * SUM(num_trans) OVER ()) AS bp
    FROM grouped
)
SELECT payment_method, num_trans, total_num_trans, CASE WHEN bp < 0 THEN '-' ELSE '' END || format('{:,}', abs(bp) // 100) || '.' || lpad(CAST(abs(bp) % 100 AS VARCHAR), 2, '0') || '%' AS pct, total_amount
FROM bp ORDER BY num_trans DESC, payment_method ASC NULLS FIRST
