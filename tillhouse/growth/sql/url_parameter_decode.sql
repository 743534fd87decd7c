-- Occurrences of each decoded query parameter.
WITH urls AS (
    SELECT DISTINCT id, split_part(context_page_url, '#', 1) AS url FROM page_views
), pieces AS (
    SELECT unnest(string_split(url[strpos(url, '?') + 1:], '&')) AS piece
    FROM urls WHERE contains(url, '?')
), decoded AS (
    SELECT split_part(piece, '=', 1) AS parameter, piece[strpos(piece, '=') + 1:] AS raw,
        CASE WHEN regexp_full_match(raw, '([^%]|%[0-9a-fA-F]{2})*') THEN try(url_decode(raw)) END
            AS plain
    FROM pieces WHERE contains(piece, '=')
)
SELECT parameter, replace(nullif(plain, 'undefined'), '+', ' ') AS value,
    plain IS NULL AS is_malformed, count(*) AS occurrences
FROM decoded GROUP BY ALL
