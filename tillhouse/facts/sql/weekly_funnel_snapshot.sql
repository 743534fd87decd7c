-- uses: merchant_facts, weekly_churn, staff_shops
WITH current_shops AS (
    SELECT DISTINCT uuid FROM app_users
    WHERE apps_main_isactive AND uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
), churn AS (
    SELECT * FROM weekly_churn WHERE week_start = DATE '2025-06-23'
)
SELECT DATE '2025-06-30' AS dt, count(*) FILTER (is_activated) AS activated,
    count(*) FILTER (automations_last_30 >= 50) AS heavy_users,
    count(*) FILTER (workflows_enabled > 0) AS has_enabled_workflow,
    (SELECT count(DISTINCT uuid) FROM revenue_ledger WHERE dt BETWEEN '2025-05-01' AND '2025-05-31')
        AS active_customers,
    (SELECT count(*) FROM current_shops) AS active_users,
    (SELECT count(*) FROM workflows JOIN current_shops USING (uuid)
        WHERE NOT __hevo__marked_deleted AND enabled
            AND template IS DISTINCT FROM 'shopify/order/send_order_report_card_email')
        AS active_workflows,
    coalesce((SELECT churned_customers FROM churn), 0) AS churned_customers,
    coalesce((SELECT churned_users FROM churn), 0) AS churned_users,
    (SELECT round(12.167 * sum(inc_amount), 2) FROM revenue_ledger
        WHERE dt BETWEEN '2025-05-31' AND '2025-06-29') AS arr
FROM merchant_facts JOIN current_shops USING (uuid)
