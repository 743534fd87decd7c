-- Each note of a shop, as often as the install that has it most.
WITH notes AS (
    SELECT uuid, meta, unnest(meta) AS note FROM shop_installs
    WHERE NOT __hevo__marked_deleted AND uuid IS NOT NULL
)
SELECT uuid AS shop_subdomain, note.name AS name, note.value AS value,
    max(len(list_filter(meta, lambda other: other IS NOT DISTINCT FROM note)))::INT AS copies
FROM notes WHERE note IS NOT NULL
GROUP BY 1, 2, 3
