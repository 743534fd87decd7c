-- uses: parsed_tasks, staff_shops, newest_installs
SELECT _id AS task_id, uuid,
    timezone('America/Los_Angeles', timezone('UTC', _created_at)) AS created_at_pt, merchant_id,
    CASE
        WHEN (metadata ->> '$.trigger.step_type') <> 'input' OR status IN ('ready', 'skip')
            OR (metadata ->> '$.unbillable_reason') = 'unbilled_automation_entitlement' THEN false
        WHEN (metadata ->> '$.trigger.step_type') IS NULL OR status IS NULL THEN NULL
        ELSE true
    END AS is_billable,
    coalesce(metadata ->> '$.parents[0].task_id', _id) AS automation_id,
    metadata ->> '$.automation._id' AS workflow_id, metadata ->> '$.child_fails' AS child_fails
FROM parsed_tasks LEFT JOIN newest_installs USING (uuid)
WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
