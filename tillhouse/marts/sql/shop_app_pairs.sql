-- uses: workflows_mart
SELECT shop_subdomain, string_agg(pair, ',' ORDER BY pair) AS source_destination_pairs_list
FROM (
    SELECT DISTINCT shop_subdomain, source_destination_pair AS pair
    FROM workflows_mart WHERE NOT is_deleted
)
GROUP BY shop_subdomain
