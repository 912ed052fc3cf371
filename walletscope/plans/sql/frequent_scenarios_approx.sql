-- Exact per-scenario counts (repeats counted) with at least 1% of all successful rows.
WITH rows AS (
    SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020
), counts AS (
    SELECT scenario_id, count(*) AS approx_count
    FROM rows WHERE status_id = 1 AND scenario_id IS NOT NULL
    GROUP BY scenario_id
), total AS (
    SELECT CAST(sum(approx_count) AS BIGINT) AS total_rows FROM counts
)
SELECT scenario_id, approx_count, approx_count / total_rows AS share, total_rows
FROM counts, total
WHERE approx_count >= 0.01 * total_rows
