-- uses: daily_charges
WITH bookings AS (
    SELECT user_id, dt, round(sum(daily_usage_revenue), 2) AS total FROM revenue_ledger GROUP BY ALL
)
SELECT user_id AS merchant_id, dt, coalesce(amount, 0) AS charged, coalesce(total, 0) AS booked,
    round(booked - charged, 2) AS difference
FROM bookings FULL JOIN daily_charges USING (user_id, dt)
WHERE difference <> 0
    AND dt BETWEEN (SELECT min(dt) FROM revenue_ledger) AND (SELECT max(dt) FROM revenue_ledger)
