-- uses: parsed_tasks
WITH leaves AS (
    SELECT _id, lower(replace(fullkey[3:], '"', '')) AS path, bool_and(type = 'NULL') AS is_null
    FROM parsed_tasks, json_tree(metadata)
    WHERE json_type(metadata) = 'OBJECT' AND type NOT IN ('OBJECT', 'ARRAY')
    GROUP BY 1, 2
)
SELECT path, translate(path, '-.[]''', '___') AS column_name, count(*) AS task_count,
    count(*) FILTER (is_null) AS null_count
FROM leaves GROUP BY path
