WITH merged AS (
    SELECT * FROM fact_transaction_2019
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_transaction_2020)
    UNION
    SELECT * FROM fact_transaction_2020
), payments AS (
    SELECT merged.* FROM merged JOIN dim_scenario USING (scenario_id)
    WHERE transaction_type = 'Payment' AND customer_id IS NOT NULL
), failed AS (
    SELECT status_id, charged_amount, EXISTS (
        SELECT 1 FROM payments p
        WHERE p.customer_id = f.customer_id AND p.scenario_id = f.scenario_id AND p.status_id = 1
          AND p.transaction_time > f.transaction_time
          AND p.transaction_time <= f.transaction_time + INTERVAL 24 HOUR) AS recovered
    FROM payments f WHERE status_id <> 1
)
SELECT status_id, any_value(status_description) AS status_description, count(*) AS num_failed,
       count(*) FILTER (recovered) AS num_recovered,
       count(*) FILTER (recovered) / count(*) AS recovery_rate,
       CAST(coalesce(sum(charged_amount) FILTER (NOT recovered), 0) AS BIGINT) AS lost_amount
FROM failed LEFT JOIN dim_status USING (status_id)
GROUP BY status_id
