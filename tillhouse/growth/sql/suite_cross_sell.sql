-- uses: latest_profiles
WITH apps AS (
    SELECT unnest(['main', 'blog', 'gate', 'upload', 'options', 'money', 'parcel', 'page', 'survey',
        'bundle']) AS app
), installed AS (
    SELECT id, split_part(field, '_', 2) AS app, ts
    FROM (UNPIVOT latest_profiles ON COLUMNS('^apps_[a-z]+_installedat$') INTO NAME field VALUE ts)
)
SELECT a.app AS from_app, b.app AS to_app,
    count(one.ts) FILTER (other.ts IS NULL OR other.ts > one.ts) AS candidate_shops,
    count(*) FILTER (other.ts > one.ts) AS converted_shops,
    converted_shops / nullif(candidate_shops, 0) AS conversion_rate,
    median((other.ts::DATE - one.ts::DATE)::DOUBLE) FILTER (other.ts > one.ts) AS median_days
FROM apps a
JOIN apps b ON a.app <> b.app
LEFT JOIN installed one ON one.app = a.app
LEFT JOIN installed other ON other.app = b.app AND other.id = one.id
GROUP BY 1, 2
