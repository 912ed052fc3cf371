WITH pays AS (
    SELECT DISTINCT u.*
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
      AND u.platform_id IS NOT NULL
      AND u.transaction_time >= TIMESTAMP '2019-01-01' AND u.transaction_time < TIMESTAMP '2021-01-01'
), per_platform AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_time) AS DATE) AS m, platform_id, COUNT(*) AS n
    FROM pays GROUP BY 1, 2, 3
), main AS (
    SELECT customer_id, m, platform_id FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, m ORDER BY n DESC, platform_id) AS rk
        FROM per_platform) WHERE rk = 1
), moves AS (
    SELECT a.customer_id, a.platform_id AS from_platform_id, b.platform_id AS to_platform_id
    FROM main a JOIN main b ON a.customer_id = b.customer_id AND b.m = a.m + INTERVAL 1 MONTH
    WHERE a.platform_id <> b.platform_id
), counts AS (
    SELECT from_platform_id, to_platform_id, COUNT(*) AS num_switches,
           COUNT(DISTINCT customer_id) AS num_customers
    FROM moves GROUP BY 1, 2
)
SELECT c.from_platform_id, f.payment_platform AS from_platform, c.to_platform_id,
       t.payment_platform AS to_platform, c.num_switches, c.num_customers
FROM counts c LEFT JOIN dim_platform f ON f.platform_id = c.from_platform_id
LEFT JOIN dim_platform t ON t.platform_id = c.to_platform_id
ORDER BY c.from_platform_id, c.to_platform_id
