WITH qualifying AS (
    SELECT f.customer_id, month(f.transaction_time) AS activity_month
    FROM fact_transaction_2019 f
    JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.sub_category = 'Telco Card' AND f.customer_id IS NOT NULL
      AND f.transaction_time >= TIMESTAMP '2019-01-01' AND f.transaction_time < TIMESTAMP '2020-01-01'
), firsts AS (
    SELECT customer_id, MIN(activity_month) AS first_month FROM qualifying GROUP BY customer_id
), active AS (
    SELECT q.activity_month, COUNT(DISTINCT q.customer_id) AS retained_users
    FROM qualifying q JOIN firsts c ON q.customer_id = c.customer_id
    WHERE c.first_month = 1
    GROUP BY q.activity_month
), sized AS (
    SELECT a.*, (SELECT COUNT(*) FROM firsts WHERE first_month = 1) AS original_users FROM active a
), bp AS (
    SELECT *, (20000 * retained_users + sign(retained_users) * original_users) // (2 * original_users) AS bp
    FROM sized
)
SELECT CAST(activity_month AS INTEGER) AS present_month, 1 AS first_purchase,
       CAST(activity_month - 1 AS INTEGER) AS subsequent_month,
       retained_users, CAST(original_users AS BIGINT) AS original_users,
       CASE WHEN bp < 0 THEN '-' ELSE '' END || format('{:,}', abs(bp) // 100) || '.' || lpad(CAST(abs(bp) % 100 AS VARCHAR), 2, '0') || '%' AS pct_retained
FROM bp
ORDER BY present_month
