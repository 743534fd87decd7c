-- The installs that are scored for churn, and whether they were removed within 30 days.
SELECT _id AS install_id, EXISTS (
    FROM app_events
    WHERE user_id = uuid AND event = 'uninstall' AND source = 'lifecycle' AND handle = 'main'
        AND ts BETWEEN _created_at AND _created_at + INTERVAL 30 DAYS
) AS churned
FROM shop_installs
WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL
    AND _created_at >= TIMESTAMP '2025-01-01' AND _created_at < TIMESTAMP '2025-05-31'
