WITH payments AS (
    SELECT f.transaction_id, f.charged_amount,
           CASE WHEN f.charged_amount IS NULL OR f.charged_amount > 10000000 THEN 4
                WHEN f.charged_amount <= 10000 THEN 0
                WHEN f.charged_amount <= 100000 THEN 1
                WHEN f.charged_amount <= 1000000 THEN 2
                ELSE 3 END AS band
    FROM fact_transaction_2019 f JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.transaction_type = 'Payment'
)
SELECT ['<=10K', '10K-100K', '100K-1M', '1M-10M', '>10M'][band + 1] AS amount_band,
       COUNT(transaction_id) AS num_trans, CAST(SUM(charged_amount) AS BIGINT) AS total_amount
FROM payments GROUP BY band ORDER BY band
