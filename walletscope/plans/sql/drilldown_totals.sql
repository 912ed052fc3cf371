WITH kept AS (
    SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month, transaction_type, category,
           payment_platform, payment_method, customer_id, charged_amount
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020)
    LEFT JOIN dim_scenario USING (scenario_id)
    LEFT JOIN dim_platform USING (platform_id)
    LEFT JOIN dim_payment_channel USING (payment_channel_id)
    WHERE status_id = 1
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(transaction_type) = 0 THEN 'transaction_type' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(payment_platform) = 0 THEN 'payment_platform' END,
                 CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END) AS grouped_by,
       month, transaction_type, category, payment_platform, payment_method,
       count(*) AS num_trans, count(DISTINCT customer_id) AS num_customers,
       CAST(coalesce(sum(charged_amount), 0) AS BIGINT) AS total_amount
FROM kept
GROUP BY CUBE (month, transaction_type, category, payment_platform, payment_method)
HAVING grouping(category) = 1 OR grouping(transaction_type) = 0
