-- uses: achieved_steps, stg_shops
SELECT shop_subdomain, step_order, step_name, event, source, achieved_at_pt,
    date_diff('hour', first_installed_at_pt, achieved_at_pt) AS hours_since_install
FROM achieved_steps JOIN stg_shops USING (shop_subdomain)
