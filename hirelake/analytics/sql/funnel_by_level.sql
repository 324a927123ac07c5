SELECT job_level, total_applications, total_hires, conversion_rate_pct, avg_days_to_hire, avg_quality_of_hire
FROM funnel_measures
WHERE grain = 'level' AND job_level IS NOT NULL
