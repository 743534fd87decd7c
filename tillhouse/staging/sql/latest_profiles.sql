-- The newest profile of each shop.
SELECT coalesce(uuid, id) AS shop_subdomain, *
FROM app_users
QUALIFY row_number() OVER (
    PARTITION BY shop_subdomain ORDER BY createdat DESC NULLS FIRST, id DESC
) = 1
