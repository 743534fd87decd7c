-- Shop, time and sale of each payout line, or why it is rejected.
WITH split AS (
    SELECT line_id, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field
            END, ''
        )
    ) AS f
    FROM payout_lines
    WHERE line_no <> 1 AND regexp_matches(line, '\S')
), checked AS (
    SELECT *, try_strptime(replace(f[5], ' UTC', ''), '%Y-%m-%d %H:%M:%S') AS charged,
        CASE
            WHEN len(f) < 8 THEN 'short_line'
            WHEN replace(f[5], ' UTC', '') IS DISTINCT FROM charged::VARCHAR THEN 'bad_time'
            WHEN NOT regexp_full_match(f[8], '-?\d+(\.\d+)?') THEN 'bad_sale'
        END AS reject_reason
    FROM split
)
SELECT line_id, f[3] AS shop, charged AS charge_creation_time, f[8]::DOUBLE AS sale, reject_reason
FROM checked WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
