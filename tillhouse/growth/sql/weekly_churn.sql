-- uses: install_sessions, parsed_installs
SELECT date_trunc('week', uninstalled_on)::DATE AS week_start, count(*) AS churned_users,
    count(*) FILTER (try_cast(billing ->> '$.plan_price' AS DECIMAL(38, 2)) > 0)
        AS churned_customers
FROM install_sessions s
LEFT JOIN parsed_installs i
    ON i.uuid = s.uuid AND date_trunc('minute', _created_at) = date_trunc('minute', installed_on)
WHERE uninstalled_on IS NOT NULL
GROUP BY 1
