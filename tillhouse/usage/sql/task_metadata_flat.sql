-- uses: parsed_tasks
SELECT _id AS parent_id, row_number() OVER (ORDER BY _id DESC) AS row_id,
    m ->> '$.memory' AS memory, m ->> '$.enqueued' AS enqueued, m ->> '$.updated_at' AS updated_at,
    m ->> '$.replayed_by' AS replayed_by, m ->> '$.source' AS source,
    m ->> '$.unbillable_reason' AS unbillable_reason, m ->> '$.depth_parent_id' AS depth_parent_id,
    m ->> '$.is_test' AS is_test, m ->> '$.active' AS active, m ->> '$.child_fails' AS child_fails,
    m ->> '$.billable' AS billable, m ->> '$.execution_time' AS execution_time,
    m ->> '$.replay_of' AS replay_of, m ->> '$.created_at' AS created_at,
    m ->> '$.payload_hash' AS payload_hash, m ->> '$.is_premium' AS is_premium,
    m ->> '$.external_id' AS external_id, m ->> '$.external_label' AS external_label,
    m ->> '$.replay_count' AS replay_count, m ->> '$._id' AS metadata_id,
    m ->> '$.trigger._id' AS trigger_id, m ->> '$.trigger.trigger_name' AS trigger_name,
    m ->> '$.trigger.trigger_key' AS trigger_key, m ->> '$.trigger.step_type' AS trigger_step_type,
    m ->> '$.automation._id' AS automation_id,
    m ->> '$.automation.automation_name' AS automation_name,
    m ->> '$.automation.automation_key' AS automation_key, m ->> '$.parents' AS parents
FROM (SELECT _id, metadata AS m FROM parsed_tasks)
