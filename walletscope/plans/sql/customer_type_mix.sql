SELECT u.customer_id,
       COUNT(*) FILTER (WHERE s.transaction_type = 'Payment') AS num_payment,
       COUNT(*) FILTER (WHERE s.transaction_type = 'Top-up') AS num_topup,
       COUNT(*) FILTER (WHERE s.transaction_type = 'Transfer') AS num_transfer,
       COUNT(*) FILTER (WHERE s.transaction_type = 'Withdrawal') AS num_withdrawal,
       COUNT(*) FILTER (WHERE s.transaction_type = 'Refund') AS num_refund,
       COUNT(*) FILTER (WHERE s.transaction_type IS NULL
                        OR s.transaction_type NOT IN ('Payment', 'Top-up', 'Transfer', 'Withdrawal', 'Refund')) AS num_other
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
WHERE u.status_id = 1 AND u.customer_id IS NOT NULL
GROUP BY u.customer_id
