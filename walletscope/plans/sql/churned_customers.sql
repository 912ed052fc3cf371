WITH last AS (
    SELECT u.customer_id, MAX(CAST(u.transaction_time AS DATE)) AS last_payment_date
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
    GROUP BY u.customer_id
)
SELECT customer_id, last_payment_date, CAST(DATE '2020-12-31' - last_payment_date AS INTEGER) AS days_inactive
FROM last WHERE DATE '2020-12-31' - last_payment_date > 90
