-- Spreads the id of every shop to all higher shops that it can reach.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT anonymous_id, user_id FROM page_views
    WHERE anonymous_id IS NOT NULL AND user_id IS NOT NULL
), reach AS (
    SELECT user_id, user_id AS origin FROM links
    UNION
    SELECT b.user_id, origin
    FROM reach JOIN links a USING (user_id) JOIN links b USING (anonymous_id)
    WHERE b.user_id > origin
), members AS (
    SELECT user_id, min(origin) AS cluster_id FROM reach GROUP BY user_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_shops,
        count(DISTINCT anonymous_id) AS cluster_browsers
    FROM members JOIN links USING (user_id) GROUP BY cluster_id
)
SELECT * FROM members JOIN sizes USING (cluster_id)
