-- Positive charges that are equal but for their id.
SELECT uuid, merchant_id, subscription_id, created_at, billed_amount, min(_id) AS first_charge_id,
    count(*) AS copies, round(sum(billed_amount) - billed_amount, 2) AS overcharged
FROM usage_charges WHERE billed_amount > 0
GROUP BY 1, 2, 3, 4, 5 HAVING copies > 1
