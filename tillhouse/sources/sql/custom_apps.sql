-- uses: lookup_load
SELECT l.line_no, shop_subdomain, daily_plan_revenue, first_dt, last_dt
FROM lookup_load JOIN lookup_lines l USING (line_id)
WHERE l.file_name = 'custom_apps.csv' AND shop_subdomain IS NOT NULL
