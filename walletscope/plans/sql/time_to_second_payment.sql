WITH pays AS (
    SELECT DISTINCT u.*
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
      AND u.transaction_time >= TIMESTAMP '2019-01-01' AND u.transaction_time < TIMESTAMP '2021-01-01'
), ordered AS (
    SELECT customer_id, CAST(transaction_time AS DATE) AS d,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_time, transaction_id) AS rn
    FROM pays
), firsts AS (
    SELECT customer_id, MAX(CASE WHEN rn = 1 THEN d END) AS d1, MAX(CASE WHEN rn = 2 THEN d END) AS d2
    FROM ordered GROUP BY customer_id
), banded AS (
    SELECT date_trunc('month', d1)::DATE AS first_month,
           CASE WHEN d2 IS NULL THEN 6 WHEN d2 - d1 <= 0 THEN 0 WHEN d2 - d1 <= 7 THEN 1
                WHEN d2 - d1 <= 30 THEN 2 WHEN d2 - d1 <= 90 THEN 3 WHEN d2 - d1 <= 365 THEN 4 ELSE 5 END AS band
    FROM firsts
), counts AS (
    SELECT first_month, band, COUNT(*) AS num_customers FROM banded GROUP BY first_month, band
)
SELECT first_month,
       ['same day', '1-7', '8-30', '31-90', '91-365', 'over 365', 'none'][band + 1] AS days_band,
       num_customers,
       CAST(SUM(num_customers) OVER (PARTITION BY first_month) AS BIGINT) AS cohort_customers,
       num_customers / SUM(num_customers) OVER (PARTITION BY first_month) AS share
FROM counts ORDER BY first_month, band
