-- Each shop's latest install view that has an earlier first touch in the same browser.
WITH touches AS (
    SELECT DISTINCT ON (anonymous_id) * FROM page_views
    WHERE context_campaign_source <> '' OR contains(context_page_referrer, 'apps.market.example')
        OR contains(context_page_referrer, 'www.search.example')
    ORDER BY ts, id
)
SELECT DISTINCT ON (v.user_id) v.user_id AS uuid, v.ts AS installed_at, t.anonymous_id,
    coalesce(
        t.context_campaign_source,
        if(contains(t.context_page_referrer, 'apps.market.example'), 'market', 'search')
    ) AS combined_source,
    t.context_campaign_source AS campaign_source, t.context_campaign_name AS campaign_name,
    t.context_campaign_medium AS campaign_medium, t.context_campaign_content AS campaign_content,
    t.context_page_referrer AS referrer,
    if(contains(t.context_page_url, 'app.product.example'), '', t.context_page_url) AS landing_url
FROM page_views v JOIN touches t ON t.anonymous_id = v.anonymous_id AND t.ts <= v.ts
WHERE v.user_id IS NOT NULL AND v.context_page_url ILIKE '%/apps/main/install%'
ORDER BY v.ts DESC, v.id DESC
