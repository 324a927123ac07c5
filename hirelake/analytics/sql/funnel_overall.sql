SELECT total_applications, total_hires, total_rejected, total_withdrawn, conversion_rate_pct, avg_days_to_hire,
       avg_quality_of_hire
FROM funnel_measures
WHERE grain = 'company'
