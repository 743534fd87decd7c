-- uses: shop_documents
WITH buckets(days, label) AS (
    VALUES (7, '2-First Week (Day 2-7)'), (31, '3-First Month (After First Week)'),
        (90, '4-First Quarter (After First Month)'), (180, '5-First Half (After First Quarter)'),
        (365, '6-First Year (After First Half)'), (547, '7-First 18 Months (After First Year)'),
        (730, '8-First 2 Years (After 18 Months)')
), stores AS (
    SELECT shop_subdomain, shopify ->> '$.name' AS shop_name, shopify ->> '$.country' AS country,
        timezone('America/Los_Angeles', try_cast(shopify ->> '$.created_at' AS TIMESTAMPTZ))
            AS store_created_at_pt,
        try_cast(analytics ->> '$.initial.orders_count' AS BIGINT) AS orders_initial_count,
        try_cast(analytics ->> '$.orders.count' AS BIGINT) AS orders_current_count,
        (wizard ->> '$.builder.step') IS NOT DISTINCT FROM 'complete' AS is_wizard_completed,
        date_trunc('week', first_installed_at_pt)::DATE AS cohort_week,
        date_trunc('month', first_installed_at_pt)::DATE AS cohort_month,
        (first_installed_at_pt::DATE - store_created_at_pt::DATE)::INT AS store_age_days,
        ((cohort_week - date_trunc('week', store_created_at_pt)::DATE) / 7)::INT AS store_age_weeks
    FROM shop_documents
)
SELECT *, if(store_age_days = 0, '1-First Day', coalesce(
    (SELECT arg_min(label, days) FROM buckets WHERE store_age_days <= days), '9-2nd Year+'
)) AS store_age_bucket
FROM stores
