WITH weeks AS (
    SELECT DISTINCT u.customer_id, CAST(date_trunc('week', u.transaction_time) AS DATE) AS w
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
      AND u.transaction_time >= TIMESTAMP '2019-01-01' AND u.transaction_time < TIMESTAMP '2021-01-01'
), cohorts AS (SELECT customer_id, MIN(w) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
cells AS (
    SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, wk.w) / 7 AS INTEGER) AS age,
           COUNT(DISTINCT wk.customer_id) AS active_customers
    FROM weeks wk JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT cells.cohort_week, age, active_customers, sizes.cohort_size,
       active_customers / sizes.cohort_size AS retention_rate
FROM cells JOIN sizes USING (cohort_week) ORDER BY cohort_week, age
