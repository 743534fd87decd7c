-- uses: payout_export_load
SELECT replace(shop, '.shops.example', '') AS uuid,
    round(sum(sale) FILTER (charge_creation_time > TIMESTAMP '2025-05-31'), 2) AS last_30,
    round(sum(sale) FILTER (charge_creation_time > TIMESTAMP '2025-04-01'), 2) AS last_90,
    round(sum(sale), 2) AS all_time
FROM payout_export_load WHERE shop IS NOT NULL
GROUP BY 1 HAVING max(charge_creation_time) > TIMESTAMP '2025-05-31'
