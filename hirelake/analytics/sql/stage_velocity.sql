SELECT to_stage AS stage, count(*) AS total_events,
       {half_up: sum(days_in_stage); count(*); 10} AS avg_days_in_stage,
       median(days_in_stage) AS median_days, min(days_in_stage) AS min_days, max(days_in_stage) AS max_days,
       round(stddev_samp(days_in_stage) + 1e-11, 1) AS stdev_days
FROM fact_stage_events
WHERE days_in_stage < 60 AND to_stage NOT IN ('Applied', 'Offer Accepted', 'Hired')
GROUP BY to_stage
