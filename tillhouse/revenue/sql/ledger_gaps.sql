-- Lists every day of every account, and joins up consecutive days with the same problem.
WITH calendar AS (
    SELECT user_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
    FROM revenue_ledger GROUP BY user_id
), problems AS (
    SELECT user_id, dt, if(count(id) = 0, 'missing', 'repeated') AS problem,
        greatest(count(id) - 1, 0) AS surplus
    FROM calendar LEFT JOIN revenue_ledger USING (user_id, dt)
    GROUP BY user_id, dt HAVING count(id) <> 1
), islands AS (
    SELECT *, dt - (row_number() OVER (PARTITION BY user_id, problem ORDER BY dt))::INT AS island
    FROM problems
)
SELECT user_id, min(dt) AS first_day, max(dt) AS last_day, problem, count(*)::INT AS days,
    sum(surplus)::BIGINT AS surplus_rows
FROM islands GROUP BY user_id, problem, island
