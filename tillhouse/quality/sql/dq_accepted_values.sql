-- uses: parsed_installs
SELECT 'billing_method' AS check_name, _id AS record_id, billing ->> '$.method.name' AS text_value,
    NULL::DOUBLE AS number_value
FROM parsed_installs WHERE text_value NOT IN ('shopify', 'chargebee')
UNION ALL
SELECT 'step_type', _id, trigger_type, NULL FROM workflow_steps
WHERE trigger_type NOT IN ('input', 'output')
UNION ALL
SELECT 'step_count', automation, NULL, count(*) FROM workflow_steps
WHERE NOT __hevo__marked_deleted GROUP BY automation HAVING count(automation) > 100
UNION ALL
SELECT 'billed_amount', _id, NULL, billed_amount FROM usage_charges WHERE billed_amount < 0
