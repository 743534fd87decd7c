-- uses: stg_tasks
WITH live_tasks AS (
    FROM stg_tasks WHERE NOT __hevo__marked_deleted
), sent AS (
    SELECT if(step_type = 'input', _id, first_parent_id) AS run_id, sum(records) AS records
    FROM (SELECT DISTINCT task_id, records, sent_at FROM task_transfers)
    JOIN live_tasks ON _id = task_id
    WHERE status = 'success' AND records > 0
    GROUP BY run_id
), runs AS (
    SELECT workflow_id, _id AS run_id, records, _created_at > TIMESTAMP '2025-05-31' AS recent
    FROM live_tasks LEFT JOIN sent ON _id = run_id
    WHERE step_type = 'input' AND is_test IS NOT TRUE
)
SELECT _id AS workflow_id, count(run_id) AS run_count, count(records) AS moved_data_count,
    coalesce(sum(records), 0) AS records_moved,
    count(run_id) FILTER (recent) AS thirty_day_run_count,
    count(records) FILTER (recent) AS thirty_day_moved_data_count,
    coalesce(sum(records) FILTER (recent), 0) AS thirty_day_records_moved,
    moved_data_count / nullif(run_count, 0) AS moved_data_rate,
    thirty_day_moved_data_count / nullif(thirty_day_run_count, 0) AS thirty_day_moved_data_rate
FROM workflows LEFT JOIN runs ON _id = runs.workflow_id
GROUP BY _id
