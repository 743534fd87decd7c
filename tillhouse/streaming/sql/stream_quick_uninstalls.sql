-- Installs with an uninstall in the next 24 hours.
SELECT user_id, handle, i.ts AS installed_at, min(u.ts) AS uninstalled_at,
    date_diff('minute', installed_at, uninstalled_at) AS minutes_until_uninstall
FROM app_events i JOIN app_events u USING (user_id, handle, source)
WHERE source = 'lifecycle' AND i.event = 'install' AND u.event = 'uninstall'
    AND u.ts BETWEEN i.ts AND i.ts + INTERVAL 24 HOURS
GROUP BY 1, 2, 3
