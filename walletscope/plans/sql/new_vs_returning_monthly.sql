WITH months AS (
    SELECT DISTINCT customer_id, CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u WHERE status_id = 1 AND customer_id IS NOT NULL
), firsts AS (
    SELECT customer_id, MIN(year * 12 + month) AS first_m FROM months GROUP BY customer_id
)
SELECT year, month, COUNT(*) AS active_customers,
       COUNT(*) FILTER (WHERE year * 12 + month = first_m) AS new_customers,
       COUNT(*) FILTER (WHERE year * 12 + month <> first_m) AS returning_customers
FROM months JOIN firsts USING (customer_id) GROUP BY 1, 2 ORDER BY year, month
