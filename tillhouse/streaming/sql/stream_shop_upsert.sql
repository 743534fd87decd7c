-- uses: parsed_installs
SELECT DISTINCT ON (uuid) uuid AS shop_subdomain, _id AS install_id, status,
    shopify ->> '$.plan_name' AS shopify_plan_name,
    min(_created_at) OVER shop AS first_installed_at, _created_at AS latest_installed_at,
    count(*) OVER shop AS install_count
FROM parsed_installs WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL
WINDOW shop AS (PARTITION BY uuid)
ORDER BY _created_at DESC, _id DESC
