-- uses: stg_workflow_steps, workflow_step_labels, stg_shops
SELECT s.*, step_key, step_custom_name, description, metadata
FROM stg_workflow_steps s
JOIN workflow_step_labels USING (workflow_step_id)
JOIN workflow_steps ON _id = workflow_step_id
WHERE shop_subdomain IN (SELECT shop_subdomain FROM stg_shops)
