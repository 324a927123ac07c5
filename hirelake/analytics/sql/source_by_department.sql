SELECT department, source_name, total_applications, total_hires, conversion_rate_pct, avg_days_to_hire,
       avg_quality_of_hire
FROM funnel_measures
WHERE grain = 'department and source' AND total_applications >= 5
  AND source_name IN ('Employee Referral', 'LinkedIn Recruiter', 'LinkedIn Organic', 'Recruitment Agency')
