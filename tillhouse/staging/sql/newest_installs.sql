-- The highest install id of each shop.
SELECT uuid, max(_id) AS merchant_id FROM shop_installs GROUP BY uuid
