-- uses: staff_shops
SELECT try_cast(note.value AS TIMESTAMP) AS session_at, i._id AS merchant_id, uuid,
    timezone('America/Los_Angeles', timezone('UTC', _created_at)) AS installed_at_pt
FROM (SELECT _id, unnest(meta) AS note FROM shop_installs) n
LEFT JOIN (FROM shop_installs WHERE uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)) i
    ON i._id = n._id
WHERE note.name = 'launchsessiondate'
