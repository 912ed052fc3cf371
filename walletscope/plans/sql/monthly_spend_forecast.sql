-- Least-squares line through the 24 monthly amounts (zero-filled) per type, extended to 2021.
WITH rows AS (
    SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020
), kept AS (
    SELECT r.*, s.transaction_type
    FROM rows r LEFT JOIN dim_scenario s USING (scenario_id)
    WHERE r.status_id = 1 AND year(r.transaction_time) BETWEEN 2019 AND 2020
), types AS (
    SELECT DISTINCT transaction_type FROM kept
), grid AS (
    SELECT transaction_type, g.t FROM types, range(1, 25) g(t)
), monthly AS (
    SELECT transaction_type,
           (year(transaction_time) - 2019) * 12 + month(transaction_time) AS t,
           sum(coalesce(charged_amount, 0)) AS y
    FROM kept GROUP BY ALL
), series AS (
    SELECT g.transaction_type, g.t, CAST(coalesce(m.y, 0) AS DOUBLE) AS y
    FROM grid g LEFT JOIN monthly m
      ON g.transaction_type IS NOT DISTINCT FROM m.transaction_type AND g.t = m.t
), fit AS (
    SELECT transaction_type, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
    FROM series GROUP BY transaction_type
)
SELECT transaction_type, CAST(2021 AS INTEGER) AS year, CAST(h.m AS INTEGER) AS month,
       a + b * (24 + h.m) AS forecast, b AS slope
FROM fit, range(1, 4) h(m)
