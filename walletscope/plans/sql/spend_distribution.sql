WITH profiles AS (
    SELECT f.customer_id, SUM(f.charged_amount) AS total_amount
    FROM fact_transaction_2019 f
    JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY f.customer_id
), banded AS (
    SELECT customer_id,
           CASE WHEN total_amount IS NULL OR total_amount > 10000000 THEN 10
                WHEN total_amount <= 1000000 THEN 0
                ELSE CAST(ceil(total_amount / 1000000.0) AS INTEGER) - 1 END AS band
    FROM profiles
)
SELECT CASE WHEN band = 10 THEN '>10M' WHEN band = 0 THEN '0-01M'
            ELSE lpad(CAST(band AS VARCHAR), 2, '0') || '-' || lpad(CAST(band + 1 AS VARCHAR), 2, '0') || 'M'
       END AS charged_amount_range,
       COUNT(customer_id) AS num_customers
FROM banded
GROUP BY band
ORDER BY band
