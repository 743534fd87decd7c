-- The age of each source's last load at three check times.
WITH loads(table_name, last_loaded_at, warn, error) AS (
    SELECT 'shop_installs', epoch_ms(max(__hevo__loaded_at)), 36, 48 FROM shop_installs
    UNION ALL SELECT 'workflows', epoch_ms(max(__hevo__loaded_at)), 36, 48 FROM workflows
    UNION ALL SELECT 'workflow_steps', epoch_ms(max(__hevo__loaded_at)), 36, 48 FROM workflow_steps
    UNION ALL SELECT 'usage_charges', epoch_ms(max(__hevo__loaded_at)), 36, 48 FROM usage_charges
    UNION ALL SELECT 'app_users', max(received_at), 36, 48 FROM app_users
    UNION ALL SELECT 'app_events', max(received_at), 12, 24 FROM app_events WHERE source = 'flow'
), checks AS (
    SELECT *, unnest(['2025-07-01 06:00', '2025-07-01 18:00', '2025-07-02 18:00']::TIMESTAMP[])
        AS checked_at
    FROM loads
)
SELECT table_name, checked_at, last_loaded_at,
    (epoch_us(checked_at) - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= warn THEN 'pass' WHEN age_hours <= error THEN 'warn' ELSE 'error' END
        AS status
FROM checks
