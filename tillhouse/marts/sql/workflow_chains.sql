-- uses: workflow_step_labels
WITH steps AS (
    SELECT automation AS workflow_id, __hevo__marked_deleted AS deleted, app, step_name,
        description,
        row_number() OVER (ORDER BY trigger_type NULLS LAST, weight NULLS LAST, _id) AS n
    FROM workflow_steps JOIN workflow_step_labels ON workflow_step_id = _id
    WHERE created_at < TIMESTAMP '2025-06-30' AND automation IS NOT NULL
), chained AS (
    SELECT workflow_id, deleted,
        coalesce(string_agg(app, ' • ' ORDER BY n), '') AS apps,
        coalesce(string_agg(if(deleted, app || ' → ', '') || step_name, ' • ' ORDER BY n), '')
            AS step_names,
        coalesce(string_agg(description, ' • ' ORDER BY n), '') AS descriptions
    FROM steps GROUP BY ALL
)
SELECT workflow_id,
    max(apps) FILTER (NOT deleted) AS app_chain,
    max(step_names) FILTER (NOT deleted) AS step_chain,
    max(descriptions) FILTER (NOT deleted) AS step_descriptions,
    coalesce(app_chain, max(apps) FILTER (deleted)) AS app_chain_with_deleted,
    coalesce(step_chain, max(step_names) FILTER (deleted)) AS step_chain_with_deleted
FROM chained GROUP BY workflow_id
