-- uses: single_bookings
WITH calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt) + 1, INTERVAL 1 DAY))::DATE AS day
    FROM revenue_ledger
)
SELECT day, coalesce(sum(inc_amount) FILTER (dt = day), 0) AS revenue,
    12.167 * coalesce(sum(inc_amount) FILTER (dt < day), 0) AS arr,
    count(DISTINCT uuid) FILTER (dt < day) AS paying_shops
FROM calendar LEFT JOIN single_bookings ON dt BETWEEN day - 30 AND day
GROUP BY day
