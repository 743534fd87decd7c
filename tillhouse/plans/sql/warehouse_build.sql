-- The size of every model.
-- uses: currency_conversion_rates, stg_suite_users, stg_shops, stg_billing_accounts
-- uses: stg_shop_entitlements, charges_mart, stg_workflows, stg_workflow_steps
-- uses: workflow_steps_mart, workflows_mart
SELECT 'currency_conversion_rates' AS model, count(*) AS row_count FROM currency_conversion_rates
UNION ALL SELECT 'calendar_days', DATE '2027-01-01' - DATE '2000-01-01'
UNION ALL SELECT 'stg_suite_users', count(*) FROM stg_suite_users
UNION ALL SELECT 'stg_shops', count(*) FROM stg_shops
UNION ALL SELECT 'stg_billing_accounts', count(*) FROM stg_billing_accounts
UNION ALL SELECT 'stg_shop_entitlements', count(*) FROM stg_shop_entitlements
UNION ALL SELECT 'stg_charges', count(*) FROM charges_mart
UNION ALL SELECT 'stg_workflows', count(*) FROM stg_workflows
UNION ALL SELECT 'stg_workflow_steps', count(*) FROM stg_workflow_steps
UNION ALL SELECT 'charges_mart', count(*) FROM charges_mart
UNION ALL SELECT 'workflow_steps_mart', count(*) FROM workflow_steps_mart
UNION ALL SELECT 'workflows_mart', count(*) FROM workflows_mart
UNION ALL SELECT 'shops_mart', count(*) FROM stg_shops
