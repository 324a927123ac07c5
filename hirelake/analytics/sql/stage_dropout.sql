SELECT stage, {order: stage} AS stage_order,
       count(DISTINCT application_id) AS entered,
       count(DISTINCT application_id) FILTER ({fold: event_type} = 'rejected') AS rejected,
       count(DISTINCT application_id) FILTER ({fold: event_type} = 'withdrawn') AS withdrawn,
       count(DISTINCT application_id) FILTER ({fold: event_type} IN ('rejected', 'withdrawn')) AS exited,
       100 * exited / nullif(entered, 0) AS dropout_pct
FROM (SELECT DISTINCT maps_to AS stage FROM name_aliases WHERE kind = 'stage')
LEFT JOIN silver_stage_events ON to_stage = stage
GROUP BY stage
