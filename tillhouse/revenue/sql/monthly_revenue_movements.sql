-- Lists the level of every shop in every month, and compares each with the one before.
-- uses: single_bookings
WITH kept AS (
    SELECT * FROM single_bookings WHERE uuid IS NOT NULL
), months AS (
    SELECT date_trunc('month', dt)::DATE AS month, max(dt) AS dt FROM kept GROUP BY 1
), grid AS (
    SELECT month, dt, unnest((SELECT list(DISTINCT uuid) FROM kept)) AS uuid FROM months
), levels AS (
    SELECT month, uuid, coalesce(round(30 * sum(daily_plan_revenue), 2), 0) AS new_level
    FROM grid LEFT JOIN kept USING (dt, uuid) GROUP BY ALL
), compared AS (
    SELECT *, lag(new_level) OVER earlier AS old_level, bool_or(new_level <> 0) OVER earlier AS paid
    FROM levels
    WINDOW earlier AS (
        PARTITION BY uuid ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT month,
    CASE WHEN old_level = 0 THEN if(paid, 'returned', 'new') WHEN new_level = 0 THEN 'lost'
        WHEN new_level > old_level THEN 'grown' WHEN new_level < old_level THEN 'shrunk'
        ELSE 'steady' END AS movement,
    count(*) AS shops, round(sum(new_level), 2) AS level,
    round(sum(new_level - old_level), 2) AS change
FROM compared WHERE old_level IS NOT NULL AND (old_level <> 0 OR new_level <> 0)
GROUP BY 1, 2
