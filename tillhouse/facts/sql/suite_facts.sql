-- uses: payout_ltv, staff_shops
SELECT id, uuid, createdat AS first_seen_at, shopify_planname AS shopify_plan_name,
    coalesce(all_time, 0) AS ltv_all_time, coalesce(last_30, 0) AS ltv_last_30,
    coalesce(last_90, 0) AS ltv_last_90,
    coalesce(COLUMNS('^apps_(.*)_isactive$'), false) AS '\1_is_live',
    len(list_filter([*COLUMNS('^apps_.*_isactive$')], lambda flag: flag))::INT AS num_apps_live,
    support_lastreplyat, coalesce(analytics_orders, 0) AS orders_30_days
FROM app_users LEFT JOIN payout_ltv USING (uuid)
WHERE uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
