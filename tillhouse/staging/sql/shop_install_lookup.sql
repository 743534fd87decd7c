-- The newest install of each shop with workflows, and of all other installs together.
SELECT CASE WHEN uuid IN (SELECT uuid FROM workflows) THEN uuid END AS uuid, max(_id) AS merchant_id
FROM shop_installs GROUP BY 1
