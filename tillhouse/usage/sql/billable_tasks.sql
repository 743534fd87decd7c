-- The billable tasks of all shops, numbered per shop in order of time.
-- uses: parsed_tasks
SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY _created_at NULLS LAST, _id) AS n
FROM parsed_tasks
WHERE NOT __hevo__marked_deleted AND (metadata ->> '$.trigger.step_type') = 'input'
    AND status NOT IN ('ready', 'skip')
    AND (metadata ->> '$.unbillable_reason') IS DISTINCT FROM 'unbilled_automation_entitlement'
