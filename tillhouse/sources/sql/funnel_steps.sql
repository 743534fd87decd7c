-- uses: lookup_load
SELECT l.line_no, step_name, event, step_order, source
FROM lookup_load JOIN lookup_lines l USING (line_id)
WHERE l.file_name = 'funnel_steps.csv' AND step_order IS NOT NULL
