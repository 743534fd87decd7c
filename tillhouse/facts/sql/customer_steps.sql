-- uses: customer_workflows
SELECT s.* EXCLUDE (__hevo__marked_deleted, __hevo__loaded_at), uuid, merchant_id
FROM workflow_steps s JOIN customer_workflows w ON w._id = automation
WHERE NOT __hevo__marked_deleted
