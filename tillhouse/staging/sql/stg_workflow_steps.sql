-- uses: workflow_step_labels, stg_workflows
SELECT workflow_step_id, automation AS workflow_id, shop_subdomain, trigger_type AS step_type,
    s.__hevo__marked_deleted AS is_deleted, app AS integration_app, weight AS step_weight,
    timezone('America/Los_Angeles', timezone('UTC', _created_at)) AS created_at_pt,
    (row_number() OVER (PARTITION BY automation, trigger_type ORDER BY weight NULLS LAST, _id))::INT
        AS position_in_workflow,
    l.operation_id, step_name, is_pro_app
FROM workflow_steps s
JOIN workflow_step_labels l ON workflow_step_id = _id
LEFT JOIN stg_workflows w ON w.workflow_id = automation
WHERE s.created_at < TIMESTAMP '2025-06-30'
