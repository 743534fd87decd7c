-- uses: parsed_tasks, staff_shops
SELECT _id AS run_id, uuid,
    timezone('America/Los_Angeles', timezone('UTC', _created_at)) AS created_at_pt,
    status, status NOT IN ('ready', 'skip') AS is_executed,
    metadata ->> '$.automation._id' AS workflow_id,
    metadata ->> '$.unbillable_reason' AS unbillable_reason,
    metadata ->> '$.child_fails' AS failures
FROM parsed_tasks
WHERE NOT __hevo__marked_deleted AND (metadata ->> '$.trigger.step_type') = 'input'
    AND uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
