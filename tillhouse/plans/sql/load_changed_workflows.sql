-- The workflow states after a first load.
SELECT _id AS workflow_id, uuid AS shop_subdomain, greatest(created_at, updated_at) AS updated_at,
    enabled AS is_enabled, __hevo__marked_deleted AS is_deleted, 1 AS inserted_run, 1 AS last_run
FROM workflows
