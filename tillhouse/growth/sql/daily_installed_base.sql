-- Looks up the state of every shop and app at the end of every day.
WITH lifecycle AS (
    SELECT handle, user_id, ts, bool_and(event = 'install') AS installed FROM app_events
    WHERE source = 'lifecycle' AND event IN ('install', 'uninstall')
        AND user_id IS NOT NULL AND handle IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT handle, user_id,
        unnest(generate_series(DATE '2023-06-30', DATE '2025-06-30', INTERVAL 1 DAY)) AS midnight
    FROM lifecycle GROUP BY handle, user_id
), states AS (
    SELECT g.handle, midnight::DATE AS day, installed IS TRUE AS has,
        lag(has) OVER (PARTITION BY g.handle, g.user_id ORDER BY midnight) AS had
    FROM grid g
    ASOF LEFT JOIN lifecycle l
        ON l.handle = g.handle AND l.user_id = g.user_id AND midnight + INTERVAL 1 DAY > ts
)
SELECT handle, day, count(*) FILTER (has) AS installed_shops,
    count(*) FILTER (has AND NOT had) AS gained, count(*) FILTER (had AND NOT has) AS lost
FROM states WHERE day >= DATE '2023-07-01' GROUP BY ALL
