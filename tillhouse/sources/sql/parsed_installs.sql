-- Installs whose invalid documents are null.
SELECT * REPLACE (
    try_cast(shopify AS JSON) AS shopify, try_cast(billing AS JSON) AS billing,
    try_cast(analytics AS JSON) AS analytics, try_cast(wizard AS JSON) AS wizard
)
FROM shop_installs
