-- uses: single_bookings, daily_charges
WITH calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day
    FROM revenue_ledger
), missed AS (
    SELECT day, (SELECT max(dt) FROM revenue_ledger WHERE dt < day) AS model_day
    FROM calendar WHERE day NOT IN (SELECT dt FROM revenue_ledger)
)
SELECT user_id, dt, uuid, daily_plan_revenue, daily_usage_revenue, inc_amount, false AS is_filled
FROM single_bookings
UNION ALL
SELECT b.user_id, day, uuid, daily_plan_revenue, coalesce(amount, 0),
    daily_plan_revenue + coalesce(amount, 0) AS total, true
FROM missed
JOIN single_bookings b ON b.dt = model_day
LEFT JOIN daily_charges c ON c.user_id = b.user_id AND c.dt = day
WHERE total > 0
