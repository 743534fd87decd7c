-- uses: latest_profiles
WITH pieces AS (
    SELECT shop_subdomain, app, row_number() OVER (PARTITION BY shop_subdomain, app) AS copy_no
    FROM latest_profiles, unnest(string_split(apps_main_appsused, ',')) AS t(app)
), lists AS (
    SELECT shop_subdomain, string_agg(app, ',' ORDER BY app) AS apps_used,
        coalesce(string_agg(app, ',' ORDER BY app) FILTER (
            copy_no > 1 OR app NOT IN ('transform', 'filter', 'loop', 'delay', 'logs', 'iterator')
        ), '') AS apps_used_without_glue
    FROM pieces GROUP BY ALL
)
SELECT shop_subdomain, apps_used, apps_used_without_glue
FROM latest_profiles LEFT JOIN lists USING (shop_subdomain)
