SELECT DISTINCT * FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) u
WHERE customer_id IS NOT NULL AND charged_amount IS NOT NULL
  AND scenario_id IN (SELECT scenario_id FROM dim_scenario)
