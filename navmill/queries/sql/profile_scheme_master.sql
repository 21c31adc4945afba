WITH counts AS (
    SELECT label.column_name, label.value, count(*) AS schemes
    FROM (
        SELECT unnest([
            {column_name: 'scheme_plan', value: scheme_plan},
            {column_name: 'scheme_option', value: scheme_option},
            {column_name: 'category_group_clean', value: category_group_clean},
            {column_name: 'is_active', value: is_active::VARCHAR},
            {column_name: 'amc', value: amc}]) AS label
        FROM typed_schemes)
    GROUP BY ALL)
SELECT * FROM counts
QUALIFY column_name <> 'amc'
    OR row_number() OVER (PARTITION BY column_name ORDER BY schemes DESC, value) <= 20
UNION ALL
SELECT 'eligible_group', category_group_clean, count(*)
FROM typed_schemes
WHERE is_active AND scheme_plan ILIKE 'direct' AND scheme_option ILIKE 'growth'
GROUP BY category_group_clean
