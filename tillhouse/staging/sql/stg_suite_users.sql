-- uses: latest_profiles, currency_conversion_rates
SELECT shop_subdomain,
    timezone('America/Los_Angeles', timezone('UTC', createdat)) AS first_seen_at_pt,
    date_trunc('week', first_seen_at_pt)::DATE AS suite_cohort_week,
    coalesce(updatedat, createdat, uuid_ts) AS updated_at,
    analytics_gmv * in_usd AS analytics_gmv_usd,
    CASE WHEN analytics_gmv_usd > 3000 THEN true
        ELSE shopify_planname IN ('professional', 'unlimited', 'shopify_plus') END AS is_mql,
    coalesce(least(
        apps_blog_installedat, apps_gate_installedat, apps_upload_installedat,
        apps_options_installedat, apps_money_installedat, apps_parcel_installedat,
        apps_page_installedat, apps_survey_installedat, apps_bundle_installedat
    ) < apps_main_installedat, false) AS is_pql,
    timezone('America/Los_Angeles', timezone('UTC', apps_main_reviewrequestedat))
        AS review_requested_at_pt,
    timezone('America/Los_Angeles', timezone('UTC', apps_main_reviewedat)) AS reviewed_at_pt,
    apps_main_reviewedat IS NOT NULL AS has_reviewed,
    support_lastreplyat IS NOT NULL AS has_contacted_support
FROM latest_profiles LEFT JOIN currency_conversion_rates ON currency = analytics_currency
