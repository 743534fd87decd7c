-- uses: merchant_facts, parsed_installs, install_sources
SELECT f.*, i.shopify ->> '$.plan_name' AS shopify_plan_name,
    s.campaign_source, s.landing_url, s.anonymous_id
FROM merchant_facts f
JOIN parsed_installs i ON i._id = f.merchant_id
JOIN install_sources s ON s.uuid = f.uuid
QUALIFY row_number() OVER (PARTITION BY f.uuid ORDER BY installed_at_pt DESC, merchant_id DESC) = 1
