-- uses: shop_documents
SELECT shop_subdomain,
    coalesce(billing ->> '$.method.name', 'shopify') AS billing_method_name,
    coalesce(try_cast(billing ->> '$.overage.last_count' AS DOUBLE), 0) AS overage_last_count,
    try_cast(billing ->> '$.plan.days_complete' AS DOUBLE) AS days_complete,
    billing ->> '$.plan.id' AS plan_id,
    try_cast(billing ->> '$.plan.percent_complete' AS DOUBLE) AS percent_complete,
    try_cast(billing ->> '$.plan.percent_used' AS DOUBLE) AS percent_used,
    billing ->> '$.plan.status' AS status,
    try_cast(billing ->> '$.plan.used' AS DOUBLE) AS plan_used,
    billing ->> '$.plan_name' AS plan_name,
    try_cast(billing ->> '$.plan.trial_days' AS DOUBLE) AS trial_days,
    timezone('America/Los_Angeles', timezone('UTC',
        epoch_ms(try_cast(billing ->> '$.plan.trial_ends' AS BIGINT))
    )) AS trial_ends_pt,
    timezone('America/Los_Angeles', try_cast(billing ->> '$.plan.updated_at' AS TIMESTAMPTZ))
        AS billing_updated_at_pt,
    try_cast(billing ->> '$.plan.billing_on' AS TIMESTAMP) AS billing_on_pt,
    billing ->> '$.plan.overlimit_date' AS overlimit_date,
    try_cast(billing ->> '$.plan.balance_remaining' AS DECIMAL(38, 0)) AS balance_remaining,
    billing ->> '$.method.chargebee_id' AS chargebee_id,
    coalesce(billing ->> '$.plan.interval', billing ->> '$.plan_interval') AS plan_interval,
    try_cast(billing ->> '$.plan_price' AS DECIMAL(38, 0)) AS plan_price,
    try_cast(billing ->> '$.plan.balance_used' AS DECIMAL(38, 0)) AS balance_used,
    billing ->> '$.plan_type' AS plan_type,
    plan_price::DOUBLE / if(plan_interval = 'annual', 365, 30) AS daily_plan_revenue
FROM shop_documents
