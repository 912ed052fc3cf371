WITH merged AS (
    SELECT * FROM fact_transaction_2019
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fact_transaction_2020)
    UNION
    SELECT * FROM fact_transaction_2020
), once AS (
    SELECT transaction_id, customer_id, scenario_id, charged_amount, min(transaction_time) AS transaction_time
    FROM merged JOIN dim_scenario USING (scenario_id)
    WHERE transaction_type = 'Payment' AND status_id = 1 AND customer_id IS NOT NULL AND charged_amount > 0
    GROUP BY ALL
)
SELECT *, lag(transaction_id) OVER equal_payments AS previous_transaction_id
FROM once
WINDOW equal_payments AS (PARTITION BY customer_id, scenario_id, charged_amount
                          ORDER BY transaction_time, transaction_id)
QUALIFY transaction_time - lag(transaction_time) OVER equal_payments <= INTERVAL 10 MINUTE
