-- The normalised operation and display names of every step.
WITH spelt AS (
    SELECT *, coalesce(operation_id, nullif(entity || '_' || action_name, '_')) AS operation,
        app || ' - ' || coalesce(operation, app) AS label,
        if(__hevo__marked_deleted, 'DELETED - ', '') AS mark
    FROM workflow_steps
)
SELECT _id AS workflow_step_id,
    if(regexp_matches(operation, '(?s)^order.'), replace(operation, 'order_', 'orders_'), operation)
        AS operation_id,
    if(regexp_matches(operation, '(?s)^order.'), replace(label, 'order_', 'orders_'), label)
        AS step_name,
    mark || trigger_key AS step_key,
    replace(replace(mark || trigger_name, 'In: ', ''), 'Out: ', '') AS step_custom_name,
    nullif(try_cast(metadata AS JSON) ->> '$.description', '') AS description,
    app IN (
        'sms', 'email', 'custom', 'segment', 'hubspot', 'salesforce', 'twilio', 'odoo', 'recharge',
        'recharge_legacy', 'api', 'webhook', 'json_webhook', 'quickbooks', 'gorgias', 'ftp',
        'image', 'openai', 'chatgpt', 'shipstation', 'airtable', 'data', 'dalle', 'square',
        'klaviyo', 'webrequest'
    ) AS is_pro_app
FROM spelt
