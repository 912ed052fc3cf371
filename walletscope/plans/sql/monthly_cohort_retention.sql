WITH months AS (
    SELECT DISTINCT u.customer_id, CAST(date_trunc('month', u.transaction_time) AS DATE) AS m
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u JOIN dim_scenario s ON u.scenario_id = s.scenario_id
    WHERE u.status_id = 1 AND s.transaction_type = 'Payment' AND u.customer_id IS NOT NULL
), cohorts AS (SELECT customer_id, MIN(m) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
cells AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.m) AS INTEGER) AS age,
           COUNT(DISTINCT m.customer_id) AS active_customers
    FROM months m JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT cells.cohort_month, age, active_customers, sizes.cohort_size,
       active_customers / sizes.cohort_size AS retention_rate
FROM cells JOIN sizes USING (cohort_month) ORDER BY cohort_month, age
