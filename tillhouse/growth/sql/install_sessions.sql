-- uses: staff_shops
WITH lifecycle AS (
    SELECT DISTINCT user_id AS uuid, event, ts FROM app_events
    WHERE source = 'lifecycle' AND handle = 'main'
        AND user_id IS NOT NULL AND user_id NOT IN (FROM staff_shops)
)
SELECT i.uuid, i.ts AS installed_on, u.ts AS uninstalled_on,
    date_diff('day', i.ts, coalesce(u.ts, TIMESTAMP '2025-06-30'))::INT AS duration_days,
    date_diff('hour', i.ts, coalesce(u.ts, TIMESTAMP '2025-06-30')) AS duration_hours
FROM (FROM lifecycle WHERE event = 'install') i
ASOF LEFT JOIN (FROM lifecycle WHERE event = 'uninstall') u ON i.uuid = u.uuid AND i.ts <= u.ts
