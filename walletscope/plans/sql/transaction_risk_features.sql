WITH merged AS (
    SELECT * FROM fact_transaction_2019
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_transaction_2020)
    UNION
    SELECT * FROM fact_transaction_2020
), known AS (
    SELECT * FROM merged WHERE customer_id IS NOT NULL
)
SELECT transaction_id, customer_id, transaction_time, status_id, charged_amount,
       count(*) OVER hour_before AS trans_1h,
       count(*) FILTER (status_id <> 1) OVER day_before AS failed_24h,
       CAST(coalesce(sum(charged_amount) FILTER (status_id = 1) OVER month_before, 0) AS BIGINT) AS spend_30d,
       max(transaction_time) OVER all_before AS previous_time,
       transaction_time = min(transaction_time) OVER (PARTITION BY customer_id, platform_id) AS new_platform
FROM known
WINDOW hour_before AS (PARTITION BY customer_id ORDER BY transaction_time
                       RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       day_before AS (PARTITION BY customer_id ORDER BY transaction_time
                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month_before AS (PARTITION BY customer_id ORDER BY transaction_time
                        RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       all_before AS (PARTITION BY customer_id ORDER BY transaction_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
