-- uses: shop_documents, currency_conversion_rates
WITH converted AS (
    SELECT shop_subdomain, date_trunc('month', first_installed_at_pt) AS cohort,
        try_cast(analytics ->> '$.initial.orders_gmv' AS DECIMAL(38, 0))::DOUBLE * in_usd
            AS gmv_initial_usd,
        try_cast(analytics ->> '$.orders.gmv' AS DECIMAL(38, 0))::DOUBLE * in_usd
            AS gmv_current_usd,
        in_usd IS NULL AS currency_not_supported
    FROM shop_documents LEFT JOIN currency_conversion_rates USING (currency)
)
SELECT * EXCLUDE (cohort),
    gmv_current_usd / nullif(avg(gmv_current_usd) OVER (), 0) - 1 AS gmv_current_vs_all,
    gmv_initial_usd / nullif(avg(gmv_initial_usd) OVER (PARTITION BY cohort), 0) - 1
        AS gmv_initial_vs_cohort,
    list_min(list_filter(
        [1e2, 1e3, 1e4, 5e4, 1e5, 2.5e5, 5e5, 7.5e5,
            1e6, 2e6, 5e6, 1e7, 2e7, 5e7, 1e8, 2e8, 5e8, 1e9],
        lambda bound: bound > gmv_current_usd
    ))::BIGINT AS gmv_tier
FROM converted
