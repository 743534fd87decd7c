WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components
    FROM embeddings
    WHERE label IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
           coalesce(list_sum([z[1] * z[2] FOR z IN list_zip(anchor.components, other.components)]),
                    0) AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scored
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT
           AS rank,
       vec_id AS negative_id, positive_score::BIGINT AS positive_score,
       score::BIGINT AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
