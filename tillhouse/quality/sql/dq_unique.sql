-- Repeated values of key columns.
WITH key_values(table_name, column_name, value) AS (
    SELECT 'shop_installs', '_id', _id FROM shop_installs
    UNION ALL SELECT 'usage_charges', '_id', _id FROM usage_charges
    UNION ALL SELECT 'workflow_tasks', '_id', _id FROM workflow_tasks
    UNION ALL SELECT 'app_users', 'uuid', uuid FROM app_users
    UNION ALL SELECT 'app_events', 'id', id FROM app_events
    UNION ALL SELECT 'page_views', 'id', id FROM page_views
)
SELECT *, count(*) AS occurrences FROM key_values GROUP BY ALL HAVING count(value) > 1
