WITH grouped AS (
    SELECT CAST(year(u.transaction_time) AS INTEGER) AS year, CAST(month(u.transaction_time) AS INTEGER) AS month,
           s.status_description, COUNT(*) AS num_trans
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_status s ON u.status_id = s.status_id
    GROUP BY 1, 2, 3
)
SELECT year, month, status_description, num_trans,
       num_trans / SUM(num_trans) OVER (PARTITION BY year, month) AS share
FROM grouped
ORDER BY year, month, num_trans DESC, status_description ASC NULLS FIRST
