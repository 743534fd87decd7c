-- The filled share of each required column.
WITH counts(table_name, column_name, at_least, total, filled) AS (
    SELECT 'shop_installs', '_id', 1.0, count(*), count(_id) FROM shop_installs
    UNION ALL SELECT 'shop_installs', '_created_at', 1, count(*), count(_created_at)
    FROM shop_installs
    UNION ALL SELECT 'shop_installs', 'uuid', 1, count(*), count(uuid) FROM shop_installs
    UNION ALL SELECT 'usage_charges', '_id', 1, count(*), count(_id) FROM usage_charges
    UNION ALL SELECT 'usage_charges', 'created_at', 1, count(*), count(created_at)
    FROM usage_charges
    UNION ALL SELECT 'workflows', 'uuid', 1, count(*), count(uuid) FROM workflows
    UNION ALL SELECT 'workflows', 'template', 0.9, count(*), count(template) FROM workflows
    UNION ALL SELECT 'workflow_tasks', 'uuid', 1, count(*), count(uuid) FROM workflow_tasks
    UNION ALL SELECT 'workflow_tasks', 'status', 0.9, count(*), count(status) FROM workflow_tasks
    UNION ALL SELECT 'app_users', 'uuid', 0.9, count(*), count(uuid) FROM app_users
    UNION ALL SELECT 'app_users', 'apps_main_uninstalledat', 0.5, count(*),
        count(apps_main_uninstalledat) FROM app_users
)
SELECT table_name, column_name, at_least::DOUBLE AS at_least, total AS row_count,
    total - filled AS null_count, filled / nullif(total, 0) AS filled_share,
    filled >= at_least * total AS passed
FROM counts
