WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_time) AS DATE) AS m
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id = 1 AND customer_id IS NOT NULL
), gaps AS (
    SELECT customer_id, m, date_diff('month', lag(m) OVER (PARTITION BY customer_id ORDER BY m), m) AS gap
    FROM months
)
SELECT customer_id, m AS return_month, CAST(gap - 1 AS INTEGER) AS months_inactive
FROM gaps WHERE gap >= 4
