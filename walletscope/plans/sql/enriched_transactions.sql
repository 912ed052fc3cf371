SELECT u.*, s.transaction_type, s.category, s.sub_category, c.payment_method, p.payment_platform, st.status_description
FROM (SELECT * FROM fact_transaction_2019 UNION ALL SELECT * FROM fact_transaction_2020) u
LEFT JOIN dim_scenario s ON u.scenario_id = s.scenario_id
LEFT JOIN dim_payment_channel c ON u.payment_channel_id = c.payment_channel_id
LEFT JOIN dim_platform p ON u.platform_id = p.platform_id
LEFT JOIN dim_status st ON u.status_id = st.status_id
