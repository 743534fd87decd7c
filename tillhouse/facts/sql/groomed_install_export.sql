-- The columns that an export keeps.
SELECT _id, uuid, _created_at, provider, meta, referer FROM shop_installs
