WITH profiles AS (
    SELECT f.customer_id, COUNT(DISTINCT f.scenario_id) AS num_scen
    FROM fact_transaction_2019 f
    JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
    GROUP BY f.customer_id
)
SELECT num_scen, COUNT(customer_id) AS num_customers
FROM profiles
GROUP BY num_scen
ORDER BY num_scen
