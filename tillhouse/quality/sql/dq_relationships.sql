-- Foreign-key values without a parent.
WITH orphans(table_name, column_name, value) AS (
    SELECT 'workflows', 'uuid', uuid FROM workflows ANTI JOIN shop_installs USING (uuid)
    UNION ALL
    SELECT 'usage_charges', 'uuid', uuid FROM usage_charges ANTI JOIN shop_installs USING (uuid)
    UNION ALL
    SELECT 'usage_charges', 'merchant_id', merchant_id
    FROM usage_charges ANTI JOIN shop_installs i ON i._id = merchant_id
    UNION ALL
    SELECT 'workflow_steps', 'automation', automation
    FROM workflow_steps ANTI JOIN workflows w ON w._id = automation
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE value IS NOT NULL GROUP BY ALL
