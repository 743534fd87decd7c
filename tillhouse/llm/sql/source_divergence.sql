WITH texts AS (
    SELECT row_number() OVER () AS document,
           coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (
    SELECT lang, term, count(*)::HUGEINT AS in_lang
    FROM uses
    GROUP BY ALL
    HAVING count(DISTINCT document) >= 3
),
sources AS (SELECT DISTINCT lang, source FROM texts),
counted AS (
    SELECT lang, source, term, in_lang, coalesce(found, 0)::HUGEINT AS in_source
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS found FROM uses GROUP BY ALL)
        USING (lang, source, term)
),
weights AS (
    SELECT lang, source, term, in_source,
           1 + 1000000000 * (in_source + 1) // sum(in_source + 1) OVER of_source AS p,
           1 + 1000000000 * (in_lang + 1) // sum(in_lang + 1) OVER of_source AS q
    FROM counted
    WINDOW of_source AS (PARTITION BY lang, source)
),
sums AS (
    SELECT lang, ours.source, theirs.source AS item,
           sum((ours.p - theirs.p) * (ours.p - theirs.p) // theirs.p) AS total
    FROM weights ours JOIN weights theirs USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(total, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM weights
    WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
