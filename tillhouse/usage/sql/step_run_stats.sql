-- uses: parsed_tasks
SELECT s._id AS workflow_step_id, automation AS workflow_id, app AS integration_app,
    count(t._id) AS run_count, count(*) FILTER (status = 'success') AS run_count_success,
    count(*) FILTER (status = 'fail') AS run_count_failure,
    run_count_success / nullif(run_count, 0) AS run_success_rate
FROM workflow_steps s
LEFT JOIN parsed_tasks t ON (t.metadata ->> '$.trigger._id') = s._id
    AND NOT t.__hevo__marked_deleted AND status NOT IN ('ready', 'skip')
GROUP BY 1, 2, 3
