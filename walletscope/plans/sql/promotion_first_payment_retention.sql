WITH pays AS (
    SELECT DISTINCT u.*
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
      AND u.transaction_time >= TIMESTAMP '2019-01-01' AND u.transaction_time < TIMESTAMP '2021-01-01'
), ordered AS (
    SELECT customer_id, CAST(transaction_time AS DATE) AS d, promotion_id IS NOT NULL AS promoted,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_time, transaction_id) AS rn
    FROM pays
), firsts AS (
    SELECT customer_id, MAX(CASE WHEN rn = 1 THEN d END) AS d1, MAX(CASE WHEN rn = 2 THEN d END) AS d2,
           bool_or(CASE WHEN rn = 1 THEN promoted END) AS promoted
    FROM ordered GROUP BY customer_id
)
SELECT promoted AS promoted_first_payment, COUNT(*) AS num_customers,
       COUNT(*) FILTER (WHERE d2 IS NOT NULL AND d2 - d1 <= 90) AS returned_customers,
       COUNT(*) FILTER (WHERE d2 IS NOT NULL AND d2 - d1 <= 90) / COUNT(*) AS return_rate
FROM firsts WHERE d1 <= DATE '2020-12-31' - 90 GROUP BY promoted ORDER BY promoted
