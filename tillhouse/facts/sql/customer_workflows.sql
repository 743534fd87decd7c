-- uses: staff_shops, newest_installs
SELECT w.* EXCLUDE (__hevo__marked_deleted, __hevo__loaded_at), merchant_id,
    timezone('America/Los_Angeles', timezone('UTC', created_at)) AS created_at_pt
FROM workflows w LEFT JOIN newest_installs USING (uuid)
WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
