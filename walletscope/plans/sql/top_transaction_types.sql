WITH typed AS (
    SELECT s.transaction_type, COUNT(f.transaction_id) AS num_trans
    FROM fact_transaction_2019 f
    LEFT JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1
    GROUP BY s.transaction_type
), totals AS (
    SELECT transaction_type, num_trans,
           CAST(SUM(num_trans) OVER () AS BIGINT) AS total_num_trans
    FROM typed
), bp AS (
    SELECT *, (20000 * num_trans + sign(num_trans) * total_num_trans) // (2 * total_num_trans) AS bp
    FROM totals
)
SELECT transaction_type, num_trans, total_num_trans,
       CASE WHEN bp < 0 THEN '-' ELSE '' END || format('{:,}', abs(bp) // 100) || '.'
           || lpad(CAST(abs(bp) % 100 AS VARCHAR), 2, '0') || '%' AS pct
FROM bp
ORDER BY num_trans DESC, transaction_type ASC NULLS FIRST
LIMIT 5
