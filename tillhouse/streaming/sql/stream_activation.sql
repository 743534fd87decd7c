-- uses: billable_tasks
SELECT uuid, min(_created_at) AS first_billable_at,
    max(_created_at) FILTER (n = 50) AS activated_at,
    max(_id) FILTER (n = 50) AS activating_task_id, count(*) AS billable_tasks
FROM billable_tasks WHERE uuid IS NOT NULL AND _created_at IS NOT NULL
GROUP BY uuid HAVING count(*) >= 50
