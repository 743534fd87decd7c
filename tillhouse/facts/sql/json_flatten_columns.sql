-- uses: parsed_installs
WITH leaves AS (
    SELECT _id, replace(fullkey[3:], '"', '') AS leaf_path, atom ->> '$' AS leaf
    FROM parsed_installs, json_tree(wizard)
    WHERE json_type(wizard) = 'OBJECT' AND type NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT _id AS install_id, translate(lower(leaf_path), '-.[]''', '___') AS column_name,
    arg_min(leaf, leaf_path) AS value
FROM leaves GROUP BY 1, 2
