WITH daily AS (
    SELECT CAST(transaction_time AS DATE) AS date, COUNT(*) AS num_trans
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id = 1 GROUP BY 1
), first AS (SELECT MIN(date) AS d0 FROM daily)
SELECT d.date, d.num_trans,
       (SELECT SUM(x.num_trans) FROM daily x WHERE x.date BETWEEN d.date - 6 AND d.date)
         / least(7, d.date - (SELECT d0 FROM first) + 1) AS avg_7d
FROM daily d ORDER BY d.date
