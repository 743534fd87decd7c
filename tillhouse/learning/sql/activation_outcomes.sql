-- The shops that are scored for activation, and whether they have activated.
SELECT i.uuid AS shop_subdomain, apps_main_activatedat IS NOT NULL AS is_activated
FROM shop_installs i JOIN app_users u ON u.id = i.uuid
WHERE NOT __hevo__marked_deleted
GROUP BY 1, 2 HAVING min(_created_at) >= TIMESTAMP '2025-01-01'
