-- uses: stg_shops, stg_suite_users, suite_app_flags, shop_gmv_vs_cohort, shop_store_profile
-- uses: shop_activation, shop_first_workflow
WITH described AS (
    SELECT is_activated, days_to_activation, avg(is_activated::INT) OVER () AS overall,
        ['is_mql', 'is_pql', 'gmv_tier', 'store_age_bucket', 'shopify_plan_name',
            'is_wizard_completed', 'has_had_launch_session', 'first_app_installed',
            'first_workflow_app_pair'] AS names,
        [is_mql::VARCHAR, is_pql::VARCHAR, gmv_tier::VARCHAR, store_age_bucket, shopify_plan_name,
            is_wizard_completed::VARCHAR, has_had_launch_session::VARCHAR, first_app_installed,
            first_workflow_app_pair] AS texts
    FROM stg_shops
    JOIN shop_gmv_vs_cohort USING (shop_subdomain)
    JOIN shop_store_profile USING (shop_subdomain)
    JOIN shop_activation USING (shop_subdomain)
    LEFT JOIN stg_suite_users USING (shop_subdomain)
    LEFT JOIN suite_app_flags USING (shop_subdomain)
    LEFT JOIN shop_first_workflow USING (shop_subdomain)
)
SELECT dimension, "value", count(*) AS shops, count(*) FILTER (is_activated) AS activated_shops,
    activated_shops / shops AS activation_rate, activation_rate / nullif(max(overall), 0) AS lift,
    median(days_to_activation::DOUBLE) AS median_days_to_activation
FROM (SELECT *, unnest(names) AS dimension, unnest(texts) AS "value" FROM described)
GROUP BY 1, 2
