SELECT department, count(*) AS assessments, {half_up: sum(days_in_stage); count(*); 10} AS avg_days,
       min(days_in_stage) AS min_days, max(days_in_stage) AS max_days,
       round(stddev_samp(days_in_stage) + 1e-11, 1) AS stdev_days,
       count(*) FILTER (days_in_stage > 7) AS over_7_days,
       {half_up: 100 * over_7_days; count(*); 10} AS pct_over_7_days
FROM fact_stage_events
WHERE days_in_stage < 60 AND to_stage = 'Technical Assessment'
GROUP BY department
