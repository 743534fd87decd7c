-- uses: parsed_installs, staff_shops, task_billing_flags, newest_installs, install_sources
WITH installed AS (
    SELECT _id AS merchant_id, _created_at AS installed_at FROM shop_installs
), used AS (
    SELECT merchant_id,
        count(DISTINCT automation_id) FILTER (is_billable AND _created_at > '2025-05-31')
            AS last_30,
        count(DISTINCT automation_id) FILTER (is_billable AND _created_at > '2025-04-01')
            AS last_90,
        count(DISTINCT automation_id) FILTER (is_billable) AS total,
        (list(_created_at ORDER BY _created_at NULLS LAST) FILTER (is_billable))[50]
            AS activated_at,
        min(_created_at) FILTER (_created_at > installed_at) AS first_at
    FROM task_billing_flags JOIN workflow_tasks ON _id = task_id JOIN installed USING (merchant_id)
    GROUP BY merchant_id
), built AS (
    SELECT merchant_id, count(*) FILTER (created_at > '2025-05-31') AS last_30,
        count(*) FILTER (created_at > '2025-04-01') AS last_90, count(*) AS total,
        count(*) FILTER (enabled) AS switched_on,
        min(created_at) FILTER (created_at > installed_at) AS first_at
    FROM workflows JOIN newest_installs USING (uuid) JOIN installed USING (merchant_id)
    WHERE NOT __hevo__marked_deleted GROUP BY merchant_id
), paid AS (
    SELECT user_id AS merchant_id, sum(inc_amount) FILTER (dt > '2025-05-31') AS last_30,
        sum(inc_amount) FILTER (dt > '2025-04-01') AS last_90, sum(inc_amount) AS total
    FROM revenue_ledger GROUP BY user_id
)
SELECT _id AS merchant_id, uuid,
    timezone('America/Los_Angeles', timezone('UTC', _created_at)) AS installed_at_pt,
    coalesce(u.last_30, 0) AS automations_last_30, coalesce(u.last_90, 0) AS automations_last_90,
    coalesce(u.total, 0) AS automations_all_time,
    coalesce(b.last_30, 0) AS workflows_last_30, coalesce(b.last_90, 0) AS workflows_last_90,
    coalesce(b.total, 0) AS workflows_all_time, coalesce(switched_on, 0) AS workflows_enabled,
    automations_all_time >= 50 AS is_activated, activated_at,
    date_diff('day', _created_at, u.first_at)::INT AS days_to_first_task,
    date_diff('day', _created_at, b.first_at)::INT AS days_to_first_workflow,
    coalesce(p.last_30, 0) AS ltv_last_30, coalesce(p.last_90, 0) AS ltv_last_90,
    coalesce(p.total, 0) AS ltv_all_time, combined_source, campaign_name, campaign_medium
FROM parsed_installs
LEFT JOIN install_sources USING (uuid)
LEFT JOIN used u ON u.merchant_id = _id
LEFT JOIN built b ON b.merchant_id = _id
LEFT JOIN paid p ON p.merchant_id = _id
WHERE uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
    AND (billing ->> '$.plan_name') IS NOT NULL
    AND (shopify ->> '$.plan_name') NOT IN ('affiliate', 'partner_test', 'plus_partner_sandbox')
