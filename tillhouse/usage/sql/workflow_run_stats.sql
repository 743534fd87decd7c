-- uses: run_starts
SELECT _id AS workflow_id, count(*) FILTER (is_run) AS run_count,
    count(*) FILTER (is_run AND ok) AS run_success_count,
    run_success_count / nullif(run_count, 0) AS run_success_rate,
    count(*) FILTER (is_run AND stopped) AS run_stopped_count,
    count(*) FILTER (NOT is_run) AS test_count,
    count(*) FILTER (NOT is_run AND ok) AS test_success_count,
    count(*) FILTER (is_run AND recent) AS thirty_day_run_count,
    count(*) FILTER (is_run AND recent AND ok) AS thirty_day_success_count,
    timezone('America/Los_Angeles', timezone('UTC', min(_created_at) FILTER (is_run)))
        AS first_run_at_pt
FROM workflows LEFT JOIN run_starts s ON s.workflow_id = _id
GROUP BY _id
