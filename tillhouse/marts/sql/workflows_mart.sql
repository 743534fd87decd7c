-- uses: stg_workflows, stg_workflow_steps, workflow_chains
WITH summary AS (
    SELECT workflow_id, count(*) FILTER (NOT is_deleted) AS live,
        count(*) FILTER (is_deleted) AS gone,
        bool_or(is_pro_app) FILTER (NOT is_deleted) AS pro,
        first(s ORDER BY workflow_step_id) FILTER (NOT is_deleted AND step_type = 'input') AS t,
        last(s ORDER BY workflow_step_id) FILTER (NOT is_deleted AND step_type = 'output') AS d
    FROM stg_workflow_steps s GROUP BY workflow_id
)
SELECT workflow_id, shop_subdomain, title, template_name, created_at_pt, is_enabled, is_deleted,
    coalesce(live, 0) AS step_count, coalesce(gone, 0) AS deleted_step_count,
    coalesce(live + gone, 0) AS step_count_with_deleted, coalesce(pro, false) AS has_pro_app,
    app_chain, step_chain, app_chain_with_deleted, step_chain_with_deleted, step_descriptions,
    t.integration_app AS trigger_app, t.step_name AS trigger_step_name,
    t.operation_id AS trigger_operation_id,
    d.integration_app AS destination_app, d.step_name AS destination_step_name,
    d.operation_id AS destination_operation_id,
    t.integration_app || ' - ' || d.integration_app AS source_destination_pair,
    template_name <> '' AS is_from_template,
    coalesce(
        regexp_matches(lower(app_chain), 'googlesheets|recharge|options|parcel|openai|slack'), false
    ) AS is_puc
FROM stg_workflows
LEFT JOIN summary USING (workflow_id) LEFT JOIN workflow_chains USING (workflow_id)
