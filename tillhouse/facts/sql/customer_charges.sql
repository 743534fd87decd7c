-- uses: staff_shops
SELECT * EXCLUDE (__hevo__loaded_at) FROM usage_charges
WHERE uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
