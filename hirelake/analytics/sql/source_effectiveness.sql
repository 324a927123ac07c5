SELECT source_name, source_category,
       total_applications, 100 * total_applications / sum(total_applications) OVER () AS pct_of_applications,
       total_hires, 100 * total_hires / nullif(sum(total_hires) OVER (), 0) AS pct_of_hires,
       conversion_rate_pct, avg_days_to_hire, avg_quality_of_hire
FROM funnel_measures
WHERE grain = 'source'
