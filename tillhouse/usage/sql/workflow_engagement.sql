-- Distinct views, saves and enablings per workflow.
WITH viewed AS (
    SELECT id, regexp_split_to_array(context_page_url[start + 11:], '[/?#]')[1] AS workflow_id
    FROM (SELECT *, strpos(context_page_url, '/workflows/') AS start FROM page_views)
    WHERE start > 0
), counted AS (
    SELECT _id AS workflow_id,
        (SELECT count(DISTINCT id) FROM viewed v WHERE v.workflow_id = _id) AS page_view_count,
        (SELECT count(DISTINCT id) FROM app_events e
            WHERE e.workflow_id = _id AND event = 'builder_store') AS save_count,
        (SELECT count(DISTINCT id) FROM app_events e
            WHERE e.workflow_id = _id
                AND event IN ('switch_on', 'builder_switch_on')) AS enable_count
    FROM workflows
)
SELECT *, page_view_count > 0 AS has_viewed, save_count > 0 AS has_saved,
    enable_count > 0 AS has_enabled
FROM counted
