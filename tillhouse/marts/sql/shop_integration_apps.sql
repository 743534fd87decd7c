-- uses: stg_shops, stg_workflows, stg_workflow_steps
SELECT s.shop_subdomain, count(DISTINCT integration_app) AS integration_apps_enabled_count,
    count(DISTINCT integration_app) FILTER (is_pro_app) AS pro_apps_enabled_count
FROM stg_shops s
LEFT JOIN stg_workflows w ON w.shop_subdomain = s.shop_subdomain AND is_enabled AND NOT w.is_deleted
LEFT JOIN stg_workflow_steps USING (workflow_id)
GROUP BY s.shop_subdomain
