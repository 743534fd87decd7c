-- The typed lines of the three hand-kept files.
WITH split AS (
    SELECT line_id, file_name, list_transform(
        regexp_extract_all(line || ',', '\s*("(?:[^"]|"")*"|[^,]*)\s*,', 1),
        lambda field: nullif(
            trim(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END), ''
        )
    ) AS f
    FROM lookup_lines
    WHERE line_no <> 1 AND regexp_matches(line, '\S')
)
SELECT line_id, file_name, f[1] AS shop_subdomain
FROM split WHERE file_name = 'staff_subdomains.csv'
UNION ALL BY NAME
SELECT line_id, file_name, f[1] AS shop_subdomain,
    try_cast(f[2] AS DECIMAL(10, 2)) AS daily_plan_revenue,
    try_strptime(f[3], '%Y-%m-%d')::DATE AS first_dt,
    try_strptime(f[4], '%Y-%m-%d')::DATE AS last_dt
FROM split WHERE file_name = 'custom_apps.csv'
UNION ALL BY NAME
SELECT line_id, file_name, f[1] AS step_name, f[2] AS event,
    try_cast(f[3] AS INTEGER) AS step_order, f[4] AS source
FROM split WHERE file_name = 'funnel_steps.csv'
