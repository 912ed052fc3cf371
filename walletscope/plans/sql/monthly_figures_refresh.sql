WITH merged AS (
    SELECT * FROM fact_transaction_2019
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_transaction_2020)
    UNION
    SELECT * FROM fact_transaction_2020
), sides AS (
    SELECT true AS after_load, * FROM merged
    UNION ALL
    SELECT false, * FROM (SELECT DISTINCT * FROM fact_transaction_2019)
)
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS month, transaction_type, category,
       count(*) FILTER (after_load) AS num_trans,
       count(DISTINCT customer_id) FILTER (after_load) AS num_customers,
       CAST(coalesce(sum(charged_amount) FILTER (after_load), 0) AS BIGINT) AS total_amount,
       count(*) FILTER (NOT after_load) AS reported_trans,
       CAST(coalesce(sum(charged_amount) FILTER (NOT after_load), 0) AS BIGINT) AS reported_amount
FROM sides LEFT JOIN dim_scenario USING (scenario_id)
WHERE status_id = 1
GROUP BY ALL
