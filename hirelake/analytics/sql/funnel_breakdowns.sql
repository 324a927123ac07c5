SELECT CASE WHEN grouping(job_title) = 0 THEN 'role' WHEN grouping(job_level) = 0 THEN 'level'
            WHEN grouping(source_category) = 0 THEN 'source' ELSE 'department_source' END AS breakdown,
       department, job_title, job_level, source_name, source_category,
       count(*) AS total_applications,
       count(*) FILTER (hired) AS total_hires,
       count(*) FILTER (rejected) AS total_rejected,
       count(*) FILTER (withdrawn) AS total_withdrawn,
       100 * total_hires / total_applications AS conversion_rate_pct,
       trunc(avg(days_to_hire) FILTER (hired AND days_to_hire BETWEEN 1 AND 364))::INT AS avg_days_to_hire,
       avg(avg_performance_rating) FILTER (hired) AS avg_quality_of_hire
FROM fact_applications
GROUP BY GROUPING SETS ((department, job_title), (job_level), (source_name, source_category), (department, source_name))
