WITH utilities AS (
    SELECT CAST(year(f.transaction_time) AS INTEGER) AS year,
           CAST(month(f.transaction_time) AS INTEGER) AS month,
           CAST(COUNT(*) FILTER (WHERE s.sub_category = 'Electricity') AS BIGINT) AS electricity_trans,
           CAST(COUNT(*) FILTER (WHERE s.sub_category = 'Internet') AS BIGINT) AS internet_trans,
           CAST(COUNT(*) FILTER (WHERE s.sub_category = 'Water') AS BIGINT) AS water_trans
    FROM fact_transaction_2019 f
    JOIN dim_scenario s ON f.scenario_id = s.scenario_id
    WHERE f.status_id = 1 AND s.category = 'Billing'
    GROUP BY 1, 2
), totals AS (
    SELECT *, electricity_trans + internet_trans + water_trans AS total_trans_month FROM utilities
), bp AS (
    SELECT *,
           CASE WHEN total_trans_month > 0 THEN (20000 * electricity_trans + total_trans_month) // (2 * total_trans_month) END AS e_bp,
           CASE WHEN total_trans_month > 0 THEN (20000 * internet_trans + total_trans_month) // (2 * total_trans_month) END AS i_bp,
           CASE WHEN total_trans_month > 0 THEN (20000 * water_trans + total_trans_month) // (2 * total_trans_month) END AS w_bp
    FROM totals
)
SELECT year, month, electricity_trans, internet_trans, water_trans, total_trans_month,
       format('{:,}', e_bp // 100) || '.' || lpad(CAST(e_bp % 100 AS VARCHAR), 2, '0') || '%' AS electricity_pct,
       format('{:,}', i_bp // 100) || '.' || lpad(CAST(i_bp % 100 AS VARCHAR), 2, '0') || '%' AS internet_pct,
       format('{:,}', w_bp // 100) || '.' || lpad(CAST(w_bp % 100 AS VARCHAR), 2, '0') || '%' AS water_pct
FROM bp
ORDER BY year, month
