-- The snapshot looks back from the day before, so the day's own bookings do not change it.
-- uses: daily_revenue_snapshot, custom_app_daily_revenue, merchant_facts, weekly_funnel_snapshot
WITH closed_ledger AS (
    SELECT * EXCLUDE (id) FROM revenue_ledger WHERE dt <> DATE '2025-06-30'
    UNION ALL BY NAME FROM daily_revenue_snapshot
    UNION ALL BY NAME FROM custom_app_daily_revenue WHERE dt = DATE '2025-06-30'
), paid AS (
    SELECT user_id AS merchant_id, sum(inc_amount) FILTER (dt > '2025-05-31') AS last_30,
        sum(inc_amount) FILTER (dt > '2025-04-01') AS last_90, sum(inc_amount) AS ever
    FROM closed_ledger GROUP BY user_id
), closed_facts AS (
    SELECT * REPLACE (coalesce(last_30, 0) AS ltv_last_30, coalesce(last_90, 0) AS ltv_last_90,
        coalesce(ever, 0) AS ltv_all_time)
    FROM merchant_facts LEFT JOIN paid USING (merchant_id)
), stored AS (
    SELECT 'revenue_ledger' AS table_name, to_json(closed_ledger) AS record FROM closed_ledger
    UNION ALL SELECT 'merchant_facts', to_json(closed_facts) FROM closed_facts
    UNION ALL SELECT 'weekly_funnel_snapshot', to_json(week) FROM weekly_funnel_snapshot week
), figures AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('revenue_ledger', ['daily_plan_revenue', 'daily_usage_revenue', 'inc_amount']),
        ('merchant_facts', ['automations_last_30', 'automations_last_90', 'automations_all_time',
            'workflows_last_30', 'workflows_last_90', 'workflows_all_time', 'workflows_enabled',
            'days_to_first_task', 'days_to_first_workflow',
            'ltv_last_30', 'ltv_last_90', 'ltv_all_time']),
        ('weekly_funnel_snapshot', ['activated', 'heavy_users', 'has_enabled_workflow',
            'active_customers', 'active_users', 'active_workflows',
            'churned_customers', 'churned_users', 'arr'])
    ) listed (table_name, names)
), cells AS (
    SELECT table_name, column_name, record, (record ->> column_name)::DOUBLE AS figure
    FROM figures LEFT JOIN stored USING (table_name)
)
SELECT table_name, column_name, count(record) AS row_count,
    count(*) FILTER (figure <> 0) AS nonzero_count, sum(figure) AS total
FROM cells GROUP BY ALL
