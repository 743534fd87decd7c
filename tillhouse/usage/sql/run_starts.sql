-- The live tasks that start a run or a test.
-- uses: parsed_tasks
SELECT metadata ->> '$.automation._id' AS workflow_id, _created_at, status = 'success' AS ok,
    (metadata -> '$.is_test')::VARCHAR IS DISTINCT FROM 'true' AS is_run,
    _created_at > TIMESTAMP '2025-05-31' AS recent,
    status = 'stop' OR _id IN (
        SELECT metadata ->> '$.parents[0].task_id' FROM parsed_tasks
        WHERE NOT __hevo__marked_deleted AND status = 'stop'
    ) AS stopped
FROM parsed_tasks
WHERE NOT __hevo__marked_deleted AND (metadata ->> '$.trigger.step_type') = 'input'
