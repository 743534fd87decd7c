-- The local month of each shop's first live install.
SELECT uuid,
    date_trunc('month', timezone('America/Los_Angeles', timezone('UTC', min(_created_at))))::DATE
        AS cohort_month
FROM shop_installs WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL GROUP BY uuid
