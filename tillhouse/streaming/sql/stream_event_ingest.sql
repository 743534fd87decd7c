-- Every event once.
SELECT DISTINCT * EXCLUDE (received_at),
    timezone('America/Los_Angeles', timezone('UTC', ts))::DATE AS event_date_pt
FROM app_events
