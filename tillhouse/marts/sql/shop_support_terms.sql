-- uses: shop_documents
SELECT shop_subdomain,
    coalesce(len(list_filter(entitlements, lambda e: e.name = 'support' AND e.value = 'csm')), 0)
        > 0
        AS has_csm_support,
    list_filter(entitlements, lambda e: e.name = 'price_per_action')[-1].value AS price_per_action
FROM shop_documents
