SELECT p.payment_platform, COUNT(*) AS num_trans, COUNT(DISTINCT u.customer_id) AS num_customers,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_platform p ON u.platform_id = p.platform_id
WHERE u.status_id = 1
GROUP BY p.payment_platform
