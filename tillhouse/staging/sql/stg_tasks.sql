-- uses: parsed_tasks
SELECT * EXCLUDE (metadata),
    metadata ->> '$.trigger._id' AS step_id,
    metadata ->> '$.trigger.step_type' AS step_type,
    metadata ->> '$.trigger.trigger_key' AS trigger_key,
    metadata ->> '$.automation._id' AS workflow_id,
    metadata ->> '$.parents[0].task_id' AS first_parent_id,
    metadata ->> '$.depth_parent_id' AS depth_parent_id,
    metadata ->> '$.replay_of' AS replay_of,
    metadata ->> '$.unbillable_reason' AS unbillable_reason,
    metadata ->> '$.execution_time' AS execution_time,
    metadata ->> '$.child_fails' AS child_fails,
    CASE (metadata -> '$.is_test')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS is_test
FROM parsed_tasks
