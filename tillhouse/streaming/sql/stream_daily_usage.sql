-- uses: parsed_tasks, billable_tasks
SELECT uuid, timezone('America/Los_Angeles', timezone('UTC', _created_at))::DATE AS day_pt,
    count(*) AS tasks, count(*) FILTER (status = 'fail') AS failed_tasks,
    count(*) FILTER (_id IN (SELECT _id FROM billable_tasks)) AS billable_tasks,
    coalesce(
        sum([n::BIGINT FOR n IN [try_cast(metadata ->> '$.execution_time' AS DOUBLE)] IF n % 1 = 0][1]), 0
    )::BIGINT AS execution_ms
FROM parsed_tasks
WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL AND _created_at IS NOT NULL
GROUP BY 1, 2
