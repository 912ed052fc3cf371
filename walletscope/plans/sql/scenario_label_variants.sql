WITH labels AS (
    SELECT 'transaction_type' AS column_name, transaction_type AS label FROM dim_scenario
    UNION ALL SELECT 'category', category FROM dim_scenario
    UNION ALL SELECT 'sub_category', sub_category FROM dim_scenario
), counted AS (
    SELECT column_name, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS normalized_value,
           label, COUNT(*) AS num_scenarios
    FROM labels WHERE label IS NOT NULL GROUP BY column_name, label
)
SELECT * FROM counted c
WHERE (SELECT COUNT(*) FROM counted d
       WHERE d.column_name = c.column_name AND d.normalized_value = c.normalized_value) >= 2
