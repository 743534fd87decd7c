-- uses: latest_profiles
SELECT shop_subdomain,
    coalesce(apps_blog_isactive, apps_blog_installedat IS NOT NULL) AS has_blog,
    apps_blog_installedat IS NOT NULL AS has_ever_installed_blog,
    coalesce(apps_gate_isactive, apps_gate_installedat IS NOT NULL) AS has_gate,
    apps_gate_installedat IS NOT NULL AS has_ever_installed_gate,
    coalesce(apps_upload_isactive, apps_upload_installedat IS NOT NULL) AS has_upload,
    apps_upload_installedat IS NOT NULL AS has_ever_installed_upload,
    coalesce(apps_options_isactive, apps_options_installedat IS NOT NULL) AS has_options,
    apps_options_installedat IS NOT NULL AS has_ever_installed_options,
    coalesce(apps_money_isactive, apps_money_installedat IS NOT NULL) AS has_money,
    apps_money_installedat IS NOT NULL AS has_ever_installed_money,
    coalesce(apps_parcel_isactive, apps_parcel_installedat IS NOT NULL) AS has_parcel,
    apps_parcel_installedat IS NOT NULL AS has_ever_installed_parcel,
    coalesce(apps_page_isactive, apps_page_installedat IS NOT NULL) AS has_page,
    apps_page_installedat IS NOT NULL AS has_ever_installed_page,
    coalesce(apps_survey_isactive, apps_survey_installedat IS NOT NULL) AS has_survey,
    apps_survey_installedat IS NOT NULL AS has_ever_installed_survey,
    coalesce(apps_bundle_isactive, apps_bundle_installedat IS NOT NULL) AS has_bundle,
    apps_bundle_installedat IS NOT NULL AS has_ever_installed_bundle,
    has_blog OR has_gate OR has_upload OR has_options OR has_money OR has_parcel OR has_page
        OR has_survey OR has_bundle AS has_sibling_app,
    CASE
        WHEN apps_blog_installedat < apps_main_installedat THEN 'blog'
        WHEN apps_gate_installedat < apps_main_installedat THEN 'gate'
        WHEN apps_upload_installedat < apps_main_installedat THEN 'upload'
        WHEN apps_options_installedat < apps_main_installedat THEN 'options'
        WHEN apps_money_installedat < apps_main_installedat THEN 'money'
        WHEN apps_parcel_installedat < apps_main_installedat THEN 'parcel'
        WHEN apps_page_installedat < apps_main_installedat THEN 'page'
        WHEN apps_survey_installedat < apps_main_installedat THEN 'survey'
        WHEN apps_bundle_installedat < apps_main_installedat THEN 'bundle'
        ELSE 'main'
    END AS first_app_installed,
    timezone('America/Los_Angeles', timezone('UTC', least(
        *COLUMNS('^apps_.*_installedat$'),
        CASE WHEN list_count([*COLUMNS('^apps_.*_installedat$')]) < 10
            THEN TIMESTAMP '2025-06-30' END
    ))) AS first_app_installed_at_pt
FROM latest_profiles
