-- uses: shop_documents
SELECT shop_subdomain, e.name AS attribute_name, e.value AS attribute_value,
    e.status AS attribute_status
FROM (SELECT shop_subdomain, unnest(entitlements) AS e FROM shop_documents)
