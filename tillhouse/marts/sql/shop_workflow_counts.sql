-- uses: stg_shops, workflows_mart
SELECT s.shop_subdomain,
    count(*) FILTER (step_count > 1) AS workflows_current_count,
    count(*) FILTER (step_count > 1 AND is_enabled) AS workflows_enabled_current_count,
    count(DISTINCT template_name) AS templates_installed_count,
    coalesce(bool_or(is_enabled AND has_pro_app), false) AS is_using_pro_apps,
    coalesce(bool_or(is_puc), false) AS has_puc_workflow,
    coalesce(max(step_count), 0) AS max_workflow_steps,
    coalesce(max(step_count_with_deleted), 0) AS max_workflow_steps_with_deleted,
    CASE WHEN max_workflow_steps > 4 THEN 3
        WHEN max_workflow_steps > 2 OR is_using_pro_apps THEN 2 ELSE 1 END AS virtual_plan
FROM stg_shops s
LEFT JOIN workflows_mart w ON w.shop_subdomain = s.shop_subdomain AND NOT is_deleted
GROUP BY s.shop_subdomain
