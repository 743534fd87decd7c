-- The ledger without double bookings.
SELECT DISTINCT ON (user_id, dt) * FROM revenue_ledger ORDER BY id
