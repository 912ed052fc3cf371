WITH rows AS (
    SELECT customer_id, CAST(transaction_time AS DATE) AS d FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u
    WHERE status_id = 1 AND customer_id IS NOT NULL
), daily AS (
    SELECT d, COUNT(DISTINCT customer_id) AS dau FROM rows GROUP BY d
), monthly AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           COUNT(DISTINCT customer_id) AS mau FROM rows GROUP BY 1, 2
), dau AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           SUM(dau) / MAX(day(last_day(d))) AS avg_dau FROM daily GROUP BY 1, 2
)
SELECT m.year, m.month, m.mau, d.avg_dau, d.avg_dau / m.mau AS stickiness
FROM monthly m JOIN dau d USING (year, month) ORDER BY year, month
