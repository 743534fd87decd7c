-- When each staged shop first did each onboarding step.
-- uses: stg_shops, funnel_steps
WITH done AS (
    SELECT user_id AS shop_subdomain, event, source,
        timezone('America/Los_Angeles', timezone('UTC', min(ts))) AS achieved_at_pt
    FROM app_events WHERE user_id IN (SELECT shop_subdomain FROM stg_shops) GROUP BY ALL
    UNION ALL
    SELECT shop_subdomain, 'installed', 'install', first_installed_at_pt FROM stg_shops
)
SELECT * FROM done JOIN funnel_steps USING (event, source)
