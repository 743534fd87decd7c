-- uses: parsed_installs, staff_shops, daily_charges
WITH paying AS (
    SELECT _id AS user_id, uuid, DATE '2025-06-30' AS dt, billing ->> '$.plan_price' AS price,
        coalesce(billing ->> '$.plan.interval', billing ->> '$.plan_interval') AS period
    FROM parsed_installs
    WHERE status = 'active' AND uuid IS NOT NULL AND uuid NOT IN (FROM staff_shops)
        AND (shopify ->> '$.plan_name') NOT IN ('frozen', 'cancelled', 'fraudulent')
        AND (epoch_ms(try_cast(billing ->> '$.plan.trial_ends' AS BIGINT)) >= dt) IS NOT TRUE
)
SELECT dt, user_id, uuid,
    if(price = '', 0, try_cast(price AS DOUBLE)) / if(period = 'annual', 365, 30)
        AS daily_plan_revenue,
    coalesce(amount, 0) AS daily_usage_revenue,
    daily_plan_revenue + daily_usage_revenue AS inc_amount
FROM paying LEFT JOIN daily_charges USING (user_id, dt)
WHERE inc_amount > 0
