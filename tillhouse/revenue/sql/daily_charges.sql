-- Usage charges per install and UTC day.
SELECT merchant_id AS user_id, created_at::DATE AS dt, round(sum(billed_amount), 2) AS amount
FROM usage_charges WHERE merchant_id IS NOT NULL GROUP BY ALL
