-- Tasks whose invalid metadata is null.
SELECT * REPLACE (try_cast(metadata AS JSON) AS metadata) FROM workflow_tasks
