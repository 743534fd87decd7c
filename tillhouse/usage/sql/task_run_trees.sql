-- Walks down from every root, one level at a time.
-- uses: parsed_tasks
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT _id, status, metadata ->> '$.depth_parent_id' AS parent,
        coalesce([n::BIGINT FOR n IN [try_cast(metadata ->> '$.execution_time' AS DOUBLE)] IF n % 1 = 0][1], 0)
            AS ms
    FROM parsed_tasks
), walk AS (
    SELECT _id AS root, _id, status, 0 AS level, ms FROM nodes n
    WHERE NOT EXISTS (FROM nodes p WHERE p._id = n.parent)
    UNION ALL
    SELECT root, n._id, n.status, level + 1, w.ms + n.ms
    FROM walk w JOIN nodes n ON n.parent = w._id
)
SELECT root AS root_task_id, count(*) AS tasks, count(*) FILTER (status = 'fail') AS failed_tasks,
    max(level) AS depth, max(ms) AS slowest_path_ms
FROM walk GROUP BY root
