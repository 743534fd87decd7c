-- uses: parsed_installs
SELECT *, shopify ->> '$.plan_name' AS store_plan
FROM parsed_installs
WHERE NOT __hevo__marked_deleted AND _created_at < TIMESTAMP '2025-06-30'
    AND provider <> 'assistant' AND status <> 'banned'
    AND store_plan NOT IN ('staff', 'staff_business', 'shopify_alumni')
