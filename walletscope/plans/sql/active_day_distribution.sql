WITH payers AS (
    SELECT u.customer_id, u.transaction_time, u.charged_amount
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.sub_category = 'Telco Card'
), rfm AS (
    SELECT customer_id,
           CAST(date_diff('day', MAX(CAST(transaction_time AS DATE)), DATE '2020-12-31') AS INTEGER) AS recency,
           COUNT(DISTINCT CAST(transaction_time AS DATE)) AS frequency,
           CAST(SUM(charged_amount) AS BIGINT) AS monetary
    FROM payers GROUP BY customer_id
)
SELECT frequency, COUNT(customer_id) AS num_customers FROM rfm GROUP BY frequency ORDER BY frequency
