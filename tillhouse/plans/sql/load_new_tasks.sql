-- The task table after a first load.
SELECT _id AS task_id, uuid, status, _created_at AS created_at, __hevo__loaded_at AS loaded_at,
    1 AS run_no
FROM workflow_tasks
