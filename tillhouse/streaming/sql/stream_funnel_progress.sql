-- uses: funnel_steps
SELECT user_id AS shop_subdomain, max(step_order) AS max_funnel_step,
    first(ts ORDER BY step_order DESC, ts) AS achieved_at,
    count(DISTINCT step_order)::INT AS steps_reached
FROM app_events JOIN funnel_steps USING (event, source)
WHERE user_id IS NOT NULL GROUP BY user_id
