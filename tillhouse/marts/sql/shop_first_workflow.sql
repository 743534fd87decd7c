-- uses: workflows_mart, workflow_steps_mart
WITH earliest AS (
    SELECT DISTINCT ON (shop_subdomain) * FROM workflows_mart
    WHERE NOT is_deleted AND step_count > 1 ORDER BY created_at_pt, workflow_id
), ends AS (
    SELECT DISTINCT ON (workflow_id, step_type) * FROM workflow_steps_mart
    WHERE NOT is_deleted ORDER BY position_in_workflow DESC
), described AS (
    SELECT w.shop_subdomain, w.workflow_id AS id, title, app_chain, step_chain,
        t.integration_app AS trigger_app, t.step_key AS trigger_key,
        t.operation_id AS trigger_operation_id, t.step_name AS trigger_name,
        d.integration_app AS destination_app, d.step_key AS destination_key,
        d.operation_id AS destination_operation_id, d.step_name AS destination_name,
        t.integration_app || ' - ' || d.integration_app AS app_pair,
        t.step_key || ' - ' || d.step_key AS key_pair,
        t.step_name || ' - ' || d.step_name AS name_pair
    FROM earliest w
    JOIN ends t ON t.workflow_id = w.workflow_id AND t.step_type = 'input'
    LEFT JOIN ends d ON d.workflow_id = w.workflow_id AND d.step_type = 'output'
)
SELECT shop_subdomain, COLUMNS(* EXCLUDE (shop_subdomain)) AS 'first_workflow_\0' FROM described
