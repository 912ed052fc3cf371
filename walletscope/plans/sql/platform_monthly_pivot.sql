WITH platforms AS (
    SELECT CAST(year(u.transaction_time) AS INTEGER) AS year, CAST(month(u.transaction_time) AS INTEGER) AS month,
           COUNT(*) FILTER (WHERE p.payment_platform = 'Android App') AS android_trans,
           COUNT(*) FILTER (WHERE p.payment_platform = 'iOS App') AS ios_trans,
           COUNT(*) FILTER (WHERE p.payment_platform = 'Web Browser') AS web_trans,
           COUNT(*) AS total_trans
    FROM (SELECT * FROM fact_transaction_2019 UNION SELECT * FROM fact_transaction_2020) u LEFT JOIN dim_platform p ON u.platform_id = p.platform_id
    WHERE u.status_id = 1
    GROUP BY 1, 2
)
SELECT year, month, android_trans, ios_trans, web_trans,
       total_trans - android_trans - ios_trans - web_trans AS other_trans, total_trans,
       android_trans / total_trans AS android_share, ios_trans / total_trans AS ios_share,
       web_trans / total_trans AS web_share
FROM platforms ORDER BY year, month
