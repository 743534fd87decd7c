-- Each shop's first signed-in view.
SELECT DISTINCT ON (user_id) user_id AS shop_subdomain,
    timezone('America/Los_Angeles', timezone('UTC', ts)) AS first_visit_at_pt,
    nullif(COLUMNS('^context_.*'), '') AS 'first_visit_\0'
FROM page_views WHERE user_id IS NOT NULL
ORDER BY ts, id
