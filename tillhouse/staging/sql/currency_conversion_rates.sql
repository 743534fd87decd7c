-- The latest dollar-based rate of each currency.
SELECT quote_currency_id AS currency, rate AS in_usd, rate_date AS exchange_rate_at
FROM currency_rates
WHERE base_currency_id = 'USD' AND quote_currency_id <> 'USD'
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY rate_date DESC, rate DESC NULLS LAST) = 1
UNION ALL
SELECT 'USD', 1, DATE '2025-06-30'
