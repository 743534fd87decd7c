-- uses: lookup_load, payout_export_load
WITH outcomes AS (
    SELECT 'lookups' AS folder, l.file_name, line_no, t.line_id IS NULL AS skipped, false AS rejected,
        list_count([shop_subdomain, daily_plan_revenue::VARCHAR, first_dt::VARCHAR, last_dt::VARCHAR,
            step_name, event, step_order::VARCHAR, source]) AS filled, NULL::DOUBLE AS sale
    FROM lookup_lines l LEFT JOIN lookup_load t ON t.line_id = l.line_id
    WHERE l.file_name IN ('staff_subdomains.csv', 'custom_apps.csv', 'funnel_steps.csv')
    UNION ALL
    SELECT 'payouts', file_name, line_no, t.line_id IS NULL, reject_reason IS NOT NULL,
        list_count([shop, charge_creation_time::VARCHAR, sale::VARCHAR]), sale
    FROM payout_lines l LEFT JOIN payout_export_load t ON t.line_id = l.line_id
)
SELECT folder, file_name, count(*) FILTER (NOT skipped AND NOT rejected) AS loaded_rows,
    sum(filled)::BIGINT AS filled_values, count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (skipped) AS skipped_lines,
    min(line_no::BIGINT) FILTER (rejected) AS first_rejected_line, round(sum(sale), 2) AS sale_total
FROM outcomes GROUP BY 1, 2
