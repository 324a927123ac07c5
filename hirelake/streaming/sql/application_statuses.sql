SELECT application_id, event_id AS last_event_id, to_stage AS current_stage, event_date AS last_event_date,
       {fold: event_type} AS last_event_type,
       min(event_date) OVER (PARTITION BY application_id) AS first_event_date,
       max({order: to_stage}) OVER (PARTITION BY application_id) AS furthest_stage
FROM silver_stage_events
WHERE application_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY event_date DESC NULLS LAST, event_id DESC) = 1
