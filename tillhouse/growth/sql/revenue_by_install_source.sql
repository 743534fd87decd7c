-- uses: install_sources, staff_shops, single_bookings
WITH per_shop AS (
    SELECT coalesce(nullif(lower(trim(combined_source, ' ')), ''), 'unknown') AS source,
        EXISTS (FROM app_users u WHERE u.uuid = s.uuid AND apps_main_activatedat IS NOT NULL)
            AS activated,
        (SELECT sum(inc_amount) FROM single_bookings b WHERE b.uuid = s.uuid) AS paid
    FROM install_sources s WHERE uuid NOT IN (FROM staff_shops)
)
SELECT source, count(*) AS shops, count(*) FILTER (activated) AS activated_shops,
    count(paid) AS paying_shops, coalesce(sum(paid), 0) AS revenue,
    revenue / shops AS revenue_per_shop
FROM per_shop GROUP BY source
