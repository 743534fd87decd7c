-- Staged shops with the documents of their record.
-- uses: stg_shops, parsed_installs
SELECT s.*, shopify, billing, analytics, wizard, entitlements
FROM stg_shops s LEFT JOIN parsed_installs ON _id = install_id
