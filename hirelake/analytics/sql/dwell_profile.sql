SELECT scope, group_name, count(*) AS total_events, avg(days_in_stage) AS avg_days_in_stage,
       max(days_in_stage) AS max_days_in_stage
FROM (SELECT 'stage' AS scope, to_stage AS group_name, days_in_stage FROM fact_stage_events
      UNION ALL
      SELECT 'assessment', department, days_in_stage FROM fact_stage_events WHERE to_stage = 'Technical Assessment')
WHERE days_in_stage IS NOT NULL
GROUP BY scope, group_name
