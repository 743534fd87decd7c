-- uses: first_touch_attribution
SELECT DISTINCT ON (uuid) uuid, _created_at AS created_at,
    coalesce(c.combined_source, utm_source) AS combined_source,
    coalesce(c.campaign_source, utm_source) AS campaign_source,
    coalesce(c.campaign_name, utm_campaign) AS campaign_name,
    coalesce(c.campaign_source, utm_medium) AS campaign_medium,
    campaign_content, coalesce(c.referrer, referer) AS referrer, landing_url, anonymous_id
FROM shop_installs LEFT JOIN first_touch_attribution c USING (uuid)
WHERE uuid IS NOT NULL
ORDER BY _created_at DESC, _id DESC
