-- uses: stg_shops, achieved_steps
SELECT DISTINCT ON (shop_subdomain) shop_subdomain, step_order AS max_funnel_step,
    if(
        EXISTS (FROM app_users WHERE uuid = shop_subdomain AND apps_main_activatedat IS NOT NULL),
        '7-Activated', step_order || '-' || step_name
    ) AS max_funnel_step_name,
    achieved_at_pt AS max_funnel_step_achieved_at_pt,
    (step_order >= 3) IS TRUE AS has_a_workflow,
    (step_order >= 4) IS TRUE AS has_saved_a_workflow,
    (step_order >= 6) IS TRUE AS has_enabled_a_workflow
FROM stg_shops LEFT JOIN achieved_steps USING (shop_subdomain)
ORDER BY step_order DESC, achieved_at_pt NULLS LAST, event, line_no
