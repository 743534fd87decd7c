-- uses: parsed_tasks
WITH flags AS (
    SELECT 'workflows' AS table_name, * FROM (
        UNPIVOT (
            SELECT coalesce(list(COLUMNS(['enabled', 'is_premium', '__hevo__marked_deleted'])), [])
            FROM workflows
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'app_users', * FROM (
        UNPIVOT (
            SELECT coalesce(list(COLUMNS('^apps_.*_isactive$')), []) FROM app_users
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'workflow_tasks', 'metadata.is_test',
        list(CASE (metadata -> '$.is_test')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END)
    FROM parsed_tasks
    UNION ALL
    SELECT 'workflow_tasks', 'metadata.active',
        list(CASE (metadata -> '$.active')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END)
    FROM parsed_tasks
)
SELECT table_name, name AS column_name,
    len(list_filter(coalesce(value, []), lambda flag: flag)) AS true_count,
    len(list_filter(coalesce(value, []), lambda flag: NOT flag)) AS false_count,
    len(list_filter(coalesce(value, []), lambda flag: flag IS NULL)) AS null_count,
    true_count > 0 AND false_count > 0 AS passed
FROM flags
