-- uses: stg_shops, valid_installs
WITH notes AS (
    SELECT uuid,
        CASE WHEN note.name = 'launchsessiondate' AND length(note.value) = 10
            THEN try_strptime(note.value, '%Y-%m-%d')::DATE END AS launch
    FROM (SELECT uuid, unnest(meta) AS note FROM valid_installs) WHERE note IS NOT NULL
), launches AS (
    SELECT uuid AS shop_subdomain, max(launch) AS latest, count(launch) = count(*) AS only_launches
    FROM notes GROUP BY uuid
), activations AS (
    SELECT uuid AS shop_subdomain, min(apps_main_activatedat) AS activated
    FROM app_users GROUP BY uuid
)
SELECT shop_subdomain, activated AS activation_date_pt, activated IS NOT NULL AS is_activated,
    if(is_activated, 'activated', 'onboarding') AS funnel_phase,
    (activated - first_installed_at_pt::DATE)::INT AS days_to_activation,
    latest AS latest_launch_date, if(only_launches, latest, NULL) AS launch_session_date,
    launch_session_date IS NOT NULL AS has_had_launch_session,
    (activated - launch_session_date)::INT AS days_from_launch_to_activation
FROM stg_shops
LEFT JOIN launches USING (shop_subdomain) LEFT JOIN activations USING (shop_subdomain)
