-- uses: valid_installs, staff_shops, custom_apps
WITH records AS (
    SELECT uuid AS shop_subdomain, * FROM valid_installs
    WHERE uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
        AND store_plan NOT IN ('affiliate', 'partner_test', 'plus_partner_sandbox')
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY _created_at DESC, _id DESC) = 1
), custom AS (
    SELECT shop_subdomain, true AS listed, min(first_dt)::TIMESTAMP AS first_at,
        max(first_dt)::TIMESTAMP AS latest_at, max(last_dt)::TIMESTAMP AS ended_at
    FROM custom_apps GROUP BY shop_subdomain
), installed AS (
    SELECT uuid AS shop_subdomain, min(_created_at) AS first_at, max(_created_at) AS latest_at
    FROM valid_installs GROUP BY ALL
)
SELECT shop_subdomain, _id AS install_id,
    if(_id IS NULL, 'custom app', status) AS install_status,
    if(_id IS NULL, 'usd', shopify ->> '$.currency') AS currency,
    if(listed, 'none (custom app)', store_plan) AS shopify_plan_name,
    listed IS NOT NULL AS is_custom_app,
    shopify_plan_name IN ('frozen', 'fraudulent', 'paused', 'dormant', 'cancelled')
        AS is_zombie_plan,
    timezone('America/Los_Angeles', timezone('UTC', coalesce(i.first_at, c.first_at)))
        AS first_installed_at_pt,
    timezone('America/Los_Angeles', timezone('UTC', coalesce(i.latest_at, c.latest_at)))
        AS latest_installed_at_pt,
    if(_id IS NULL OR status = 'active', NULL, greatest(ended_at, apps_main_uninstalledat))
        AS uninstalled_at_pt,
    date_diff('minute', latest_installed_at_pt, uninstalled_at_pt) AS minutes_until_uninstall
FROM records
FULL JOIN custom c USING (shop_subdomain)
LEFT JOIN installed i USING (shop_subdomain)
LEFT JOIN app_users u ON u.id = shop_subdomain
