WITH long_rows AS (
    UNPIVOT (SELECT 2019 AS load, scenario_id, payment_channel_id, promotion_id, platform_id, status_id,
                    original_price, discount_value, charged_amount FROM fact_transaction_2019
             UNION ALL
             SELECT 2020, scenario_id, payment_channel_id, promotion_id, platform_id, status_id,
                    original_price, discount_value, charged_amount FROM fact_transaction_2020)
    ON COLUMNS(* EXCLUDE load) INTO NAME column_name VALUE amount
), sizes AS (
    SELECT (SELECT count(*) FROM fact_transaction_2019) AS rows_2019,
           (SELECT count(*) FROM fact_transaction_2020) AS rows_2020
), counts AS (
    SELECT column_name, amount, count(*) FILTER (load = 2019) AS old, count(*) FILTER (load = 2020) AS new
    FROM long_rows GROUP BY ALL
), shares AS (
    SELECT *, old / sum(old) OVER (PARTITION BY column_name) AS old_share,
           new / sum(new) OVER (PARTITION BY column_name) AS new_share
    FROM counts
), cumulative AS (
    SELECT *, abs(sum(old_share) OVER upto - sum(new_share) OVER upto) AS gap
    FROM shares WINDOW upto AS (PARTITION BY column_name ORDER BY amount)
)
SELECT column_name, 1 - sum(old) / any_value(rows_2019) AS null_share_2019,
       1 - sum(new) / any_value(rows_2020) AS null_share_2020,
       count(*) FILTER (old = 0) AS new_values,
       CASE WHEN column_name LIKE '%_id' THEN sum(abs(old_share - new_share)) / 2 ELSE max(gap) END AS distance
FROM cumulative, sizes
GROUP BY column_name
