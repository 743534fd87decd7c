-- uses: workflows_mart, run_starts, workflow_run_stats, workflow_engagement
WITH extra AS (
    SELECT workflow_id, count(*) FILTER (is_run AND recent AND stopped) AS recent_stops,
        min(_created_at) FILTER (is_run AND ok) AS good_run,
        min(_created_at) FILTER (NOT is_run) AS any_test,
        min(_created_at) FILTER (NOT is_run AND ok) AS good_test
    FROM run_starts GROUP BY workflow_id
)
SELECT workflow_id, shop_subdomain, template_name, is_enabled, is_deleted, step_count,
    source_destination_pair, run_count, run_success_count, run_stopped_count,
    test_count, test_success_count, thirty_day_run_count, thirty_day_success_count,
    coalesce(recent_stops, 0) AS thirty_day_stopped_count, first_run_at_pt,
    timezone('America/Los_Angeles', timezone('UTC', good_run)) AS first_successful_run_at_pt,
    timezone('America/Los_Angeles', timezone('UTC', any_test)) AS first_test_at_pt,
    timezone('America/Los_Angeles', timezone('UTC', good_test)) AS first_successful_test_at_pt,
    run_success_rate, run_stopped_count / nullif(run_count, 0) AS run_stopped_rate,
    test_success_count / nullif(test_count, 0) AS test_success_rate,
    thirty_day_success_count / nullif(thirty_day_run_count, 0) AS thirty_day_success_rate,
    thirty_day_stopped_count / nullif(thirty_day_run_count, 0) AS thirty_day_stopped_rate,
    e.* EXCLUDE (workflow_id)
FROM workflows_mart
JOIN workflow_run_stats USING (workflow_id)
JOIN workflow_engagement e USING (workflow_id)
LEFT JOIN extra USING (workflow_id)
