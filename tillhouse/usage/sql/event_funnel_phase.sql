-- uses: billable_tasks, staff_shops
SELECT id, user_id, source, event, ts, _created_at AS activated_at,
    if(activated_at >= ts, 'activated', 'onboarding') AS funnel_phase
FROM app_events LEFT JOIN billable_tasks ON uuid = user_id AND n = 50
WHERE source IN ('flow', 'workflow') AND user_id IS NOT NULL AND user_id NOT IN (FROM staff_shops)
