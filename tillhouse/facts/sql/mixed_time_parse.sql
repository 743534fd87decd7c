-- uses: parsed_installs
WITH spelt AS (
    SELECT _id, shopify ->> '$.updated_at' AS spelling,
        try_cast(regexp_extract(spelling, '^-?\d+$') AS HUGEINT) AS n
    FROM parsed_installs
)
SELECT _id AS install_id,
    CASE WHEN n IS NULL THEN timezone('UTC', try_cast(spelling AS TIMESTAMPTZ))
        ELSE make_timestamp(try_cast(CASE
            WHEN abs(n) < 31536000000 THEN n * 1000000
            WHEN abs(n) < 31536000000000 THEN n * 1000
            WHEN abs(n) < 31536000000000000 THEN n
            ELSE n // 1000
        END AS BIGINT))
    END AS updated_at_utc,
    timezone('America/Los_Angeles', timezone('UTC', updated_at_utc)) AS updated_at_pt
FROM spelt
