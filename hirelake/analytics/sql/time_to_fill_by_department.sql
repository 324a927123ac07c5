SELECT department, count(*) AS filled_jobs, avg(days_open) AS avg_days_open, median(days_open) AS median_days_open,
       count(target_fill_date) AS with_target,
       count(*) FILTER (requisition_close_date > target_fill_date) AS missed_target,
       100 * missed_target / nullif(with_target, 0) AS missed_target_pct
FROM dim_job
WHERE status = 'filled' AND days_open >= 0
GROUP BY department
