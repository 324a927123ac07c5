SELECT event_date - dayofweek(event_date)::INT AS week_start, department, to_stage AS stage, count(*) AS moves,
       count(*) FILTER ({fold: event_type} = 'rejected') AS rejections,
       count(*) FILTER ({fold: event_type} = 'withdrawn') AS withdrawals
FROM fact_stage_events
WHERE event_date IS NOT NULL
GROUP BY ALL
