-- Every entitlement of every install, numbered from the newest.
SELECT row_number() OVER (ORDER BY _id DESC, n DESC) AS row_id, _id AS parent_id, e.*
FROM (
    SELECT _id, unnest(entitlements) AS e, generate_subscripts(entitlements, 1) AS n
    FROM shop_installs
)
