-- uses: stg_shops
SELECT _id AS workflow_id, uuid AS shop_subdomain,
    timezone('America/Los_Angeles', timezone('UTC', created_at)) AS created_at_pt,
    created_at_pt::DATE AS created_on_pt,
    timezone('America/Los_Angeles', timezone('UTC', updated_at)) AS updated_at_pt,
    created_by, coalesce(contains(created_by, 'ourstaff'), false) AS is_created_by_staff,
    name AS title, coalesce(is_premium, false) AS is_premium, description, workflow_key, tags,
    enabled AS is_enabled, __hevo__marked_deleted AS is_deleted, template AS template_name, setup
FROM workflows
WHERE created_at < TIMESTAMP '2025-06-30'
    AND template <> 'shopify/order/send_order_report_card_email'
    AND uuid IN (SELECT shop_subdomain FROM stg_shops)
