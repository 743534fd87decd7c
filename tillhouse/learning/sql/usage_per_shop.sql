-- The counts that shops are segmented by.
SELECT uuid AS shop_subdomain, count(DISTINCT w._id) AS workflows, count(s._id) AS steps,
    (SELECT count(*) FROM workflow_tasks t WHERE t.uuid = w.uuid AND NOT t.__hevo__marked_deleted)
        AS tasks
FROM workflows w LEFT JOIN workflow_steps s ON automation = w._id AND NOT s.__hevo__marked_deleted
WHERE NOT w.__hevo__marked_deleted AND uuid IS NOT NULL
GROUP BY uuid
