-- uses: task_billing_flags, staff_shops, newest_installs
WITH runs AS (
    SELECT workflow_id, min(created_at_pt) AS first_run, count(*) AS total,
        min(created_at_pt) FILTER (status = 'success') AS first_success,
        count(*) FILTER (status = 'success') AS successes
    FROM task_billing_flags JOIN workflow_tasks ON _id = task_id
    WHERE is_billable GROUP BY workflow_id
), firsts AS (
    SELECT automation, app FROM workflow_steps WHERE trigger_type = 'input' AND weight = 0
), lasts AS (
    SELECT automation, app FROM workflow_steps WHERE trigger_type = 'output'
    QUALIFY weight = max(weight) OVER (PARTITION BY automation)
)
SELECT w._id AS workflow_id, merchant_id,
    (SELECT count(*) FROM workflow_steps s WHERE s.automation = w._id) AS num_steps,
    f.app AS first_step_app, l.app AS last_step_app,
    first_run AS first_run_at_pt, first_success AS first_successful_run_at_pt,
    coalesce(total, 0) AS num_runs, coalesce(successes, 0) AS num_successful_runs
FROM workflows w
LEFT JOIN newest_installs USING (uuid)
LEFT JOIN runs r ON r.workflow_id = w._id
LEFT JOIN firsts f ON f.automation = w._id
LEFT JOIN lasts l ON l.automation = w._id
WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
