SELECT fact_name, key_value, count(*) AS row_count
FROM (SELECT 'fact_applications' AS fact_name, application_id AS key_value FROM fact_applications
      UNION ALL SELECT 'fact_stage_events', event_id FROM fact_stage_events)
GROUP BY ALL
HAVING row_count > 1
