-- Walks down from every original, one replay at a time.
-- uses: parsed_tasks
WITH RECURSIVE links AS MATERIALIZED (
    SELECT r._id, o._id AS replayed FROM parsed_tasks r
    JOIN workflow_tasks o ON o._id = (r.metadata ->> '$.replay_of')
        AND o._created_at < r._created_at
), walk AS (
    SELECT DISTINCT replayed AS original, replayed AS _id, 0 AS level FROM links
    WHERE replayed NOT IN (SELECT _id FROM links)
    UNION ALL
    SELECT original, l._id, level + 1 FROM walk w JOIN links l ON l.replayed = w._id
)
SELECT original AS original_task_id, count(*) - 1 AS replays, max(level) AS longest_chain,
    last(_id ORDER BY _created_at, _id) AS last_task_id,
    last(status ORDER BY _created_at, _id) AS last_status,
    count(*) FILTER (level > 0 AND status = 'success') > 0 AS recovered
FROM walk JOIN workflow_tasks USING (_id) GROUP BY original
