SELECT time_bucket(INTERVAL 15 MINUTE, transaction_time) AS window_start, platform_id,
       COUNT(*) AS num_trans, COUNT(*) FILTER (WHERE status_id <> 1) AS num_failed,
       COUNT(*) FILTER (WHERE status_id <> 1) / COUNT(*) AS failure_rate,
       COUNT(*) >= 20 AND COUNT(*) FILTER (WHERE status_id <> 1) / COUNT(*) >= 0.5 AS alert
FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u GROUP BY 1, 2
