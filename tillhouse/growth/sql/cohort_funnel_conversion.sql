-- uses: install_cohorts, funnel_steps
WITH progress AS (
    SELECT cohort_month, unnest((SELECT list(DISTINCT step_order) FROM funnel_steps)) AS step_order,
        greatest(1, (
            SELECT max(f.step_order) FROM app_events JOIN funnel_steps f USING (event, source)
            WHERE user_id = uuid
        )) AS furthest
    FROM install_cohorts
), counted AS (
    SELECT cohort_month, step_order, count(*) AS cohort_shops,
        count(*) FILTER (furthest >= step_order) AS shops_reached
    FROM progress GROUP BY ALL
)
SELECT *, shops_reached / cohort_shops AS share_of_cohort,
    shops_reached
        / nullif(lag(shops_reached) OVER (PARTITION BY cohort_month ORDER BY step_order), 0)
        AS share_of_previous
FROM counted
