WITH days AS (
    SELECT DISTINCT customer_id, CAST(transaction_time AS DATE) AS d FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u
    WHERE status_id = 1 AND customer_id IS NOT NULL
), dates AS (SELECT d, COUNT(*) AS daily_customers FROM days GROUP BY d)
SELECT t.d AS date, t.daily_customers,
       (SELECT COUNT(DISTINCT x.customer_id) FROM days x WHERE x.d BETWEEN t.d - 29 AND t.d) AS active_30d
FROM dates t ORDER BY date
