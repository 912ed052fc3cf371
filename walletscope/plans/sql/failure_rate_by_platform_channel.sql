SELECT p.payment_platform, c.payment_method,
       COUNT(*) AS num_trans, COUNT(*) FILTER (WHERE u.status_id <> 1) AS num_failed,
       COUNT(*) FILTER (WHERE u.status_id <> 1) / COUNT(*) AS failure_rate
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u
LEFT JOIN dim_platform p ON u.platform_id = p.platform_id
LEFT JOIN dim_payment_channel c ON u.payment_channel_id = c.payment_channel_id
GROUP BY 1, 2
