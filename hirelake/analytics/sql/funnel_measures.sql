SELECT CASE grouping(department, job_level, source_name)
            WHEN 7 THEN 'company' WHEN 3 THEN 'department' WHEN 5 THEN 'level' WHEN 6 THEN 'source'
            ELSE 'department and source' END AS grain,
       department, job_level, source_name, source_category,
       count(*) AS total_applications,
       count(*) FILTER (hired) AS total_hires,
       count(*) FILTER (rejected) AS total_rejected,
       count(*) FILTER (withdrawn) AS total_withdrawn,
       100 * total_hires / nullif(total_applications, 0) AS conversion_rate_pct,
       trunc(avg(days_to_hire) FILTER (hired AND days_to_hire BETWEEN 1 AND 364))::INT AS avg_days_to_hire,
       avg(avg_performance_rating) FILTER (hired) AS avg_quality_of_hire,
       count(DISTINCT job_title) AS distinct_roles_hired
FROM fact_applications
GROUP BY GROUPING SETS ((), (department), (job_level), (source_name, source_category), (department, source_name))
