-- The share of rows without a parent.
WITH shops AS (
    SELECT uuid FROM shop_installs WHERE uuid IS NOT NULL
), counts(table_name, column_name, checked_rows, orphan_rows) AS (
    SELECT 'workflow_tasks', 'uuid', count(uuid), count(uuid) FILTER (uuid NOT IN (FROM shops))
    FROM workflow_tasks
    UNION ALL
    SELECT 'app_events', 'user_id', count(user_id),
        count(user_id) FILTER (user_id NOT IN (FROM shops))
    FROM app_events
    UNION ALL
    SELECT 'page_views', 'user_id', count(user_id),
        count(user_id) FILTER (user_id NOT IN (FROM shops))
    FROM page_views
    UNION ALL
    SELECT 'app_events', 'workflow_id', count(workflow_id),
        count(workflow_id) FILTER (workflow_id NOT IN (SELECT _id FROM workflows))
    FROM app_events
)
SELECT *,
    coalesce((200 * orphan_rows + checked_rows) // nullif(2 * checked_rows, 0), 0)::INT
        AS missing_percent,
    missing_percent = 0 AS passed
FROM counts
