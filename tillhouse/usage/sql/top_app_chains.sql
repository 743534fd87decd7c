-- The ten most widespread chains of each trigger app.
WITH chains AS (
    SELECT w._id, uuid, enabled, min(trigger_type) AS first_type,
        list(app ORDER BY trigger_type, weight NULLS LAST, s._id) AS apps
    FROM workflows w JOIN workflow_steps s ON automation = w._id
    WHERE NOT w.__hevo__marked_deleted AND NOT s.__hevo__marked_deleted
        AND uuid IS NOT NULL AND app IS NOT NULL AND trigger_type IN ('input', 'output')
    GROUP BY ALL
), counted AS (
    SELECT apps[1] AS trigger_app, array_to_string(apps, ' • ') AS app_chain,
        count(DISTINCT uuid) AS shops, count(*) AS workflows,
        count(*) FILTER (enabled) AS enabled_workflows
    FROM chains WHERE len(apps) >= 2 AND first_type = 'input' GROUP BY 1, 2
)
SELECT trigger_app,
    (
        row_number() OVER (PARTITION BY trigger_app ORDER BY shops DESC, workflows DESC, app_chain)
    )::INT
        AS rank,
    * EXCLUDE (trigger_app)
FROM counted QUALIFY rank <= 10
