SELECT department, count(*) AS total_hires, {half_up: sum(days_to_hire); count(*); 1}::INT AS avg_days_to_hire,
       min(days_to_hire) AS min_days, max(days_to_hire) AS max_days,
       round(stddev_samp(days_to_hire) + 1e-11)::INT AS stdev_days,
       count(*) FILTER (days_to_hire > 60) AS hires_over_60_days,
       {half_up: 100 * hires_over_60_days; count(*); 10} AS pct_over_60_days
FROM valid_hires
GROUP BY department
