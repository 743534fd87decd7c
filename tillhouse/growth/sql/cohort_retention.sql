-- uses: install_cohorts
WITH grid AS (
    SELECT uuid, cohort_month,
        unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-06-01')))::INT
            AS months_since
    FROM install_cohorts
), successes AS (
    SELECT uuid,
        date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', _created_at))) AS month
    FROM workflow_tasks WHERE NOT __hevo__marked_deleted AND status = 'success'
)
SELECT cohort_month, months_since, count(DISTINCT g.uuid) AS cohort_shops,
    count(DISTINCT s.uuid) AS active_shops, count(s.uuid) AS tasks,
    active_shops / cohort_shops AS retention
FROM grid g
LEFT JOIN successes s ON s.uuid = g.uuid AND month = cohort_month + to_months(months_since)
GROUP BY 1, 2
