-- uses: stg_shops
SELECT _id AS charge_id, uuid AS shop_subdomain, subscription_id, billed_count, billed_amount,
    timezone('America/Los_Angeles', timezone('UTC', created_at)) AS charged_at_pt,
    charged_at_pt::DATE AS charged_on_pt
FROM usage_charges WHERE uuid IN (SELECT shop_subdomain FROM stg_shops)
