WITH dated AS (
    SELECT DISTINCT event_id, application_id, to_stage, event_date, {order: to_stage} AS step FROM silver_stage_events
), bounded AS (
    SELECT event_id, application_id, to_stage, event_date, application_date,
           (SELECT max(event_date) FROM dated p WHERE p.application_id = e.application_id AND p.step < e.step)
               AS earlier_stage_date
    FROM dated e
    LEFT JOIN silver_applications USING (application_id)
)
SELECT *, 'DATE_SEQUENCE_ERROR' AS dq_flag
FROM bounded
WHERE event_date < application_date OR event_date < earlier_stage_date
