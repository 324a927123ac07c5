SELECT application_id, application_date,
       min(event_date) FILTER (to_stage = 'Offer') AS offer_date,
       min(event_date) FILTER (to_stage = 'Offer Accepted') AS accepted_date,
       min(event_date) FILTER (to_stage = 'Hired') AS hired_date
FROM silver_applications
LEFT JOIN silver_stage_events USING (application_id)
WHERE hired
GROUP BY application_id, application_date
