SELECT 'funnel_overall' AS report_name, count(*) AS row_count FROM funnel_overall
UNION ALL SELECT 'funnel_by_department', count(*) FROM funnel_by_department
UNION ALL SELECT 'funnel_by_level', count(*) FROM funnel_by_level
UNION ALL SELECT 'source_effectiveness', count(*) FROM source_effectiveness
UNION ALL SELECT 'source_by_department', count(*) FROM source_by_department
UNION ALL SELECT 'stage_velocity', count(*) FROM stage_velocity
UNION ALL SELECT 'assessment_bottleneck', count(*) FROM assessment_bottleneck
UNION ALL SELECT 'time_to_hire_by_department', count(*) FROM time_to_hire_by_department
UNION ALL SELECT 'recruiter_scorecard', count(*) FROM recruiter_scorecard
UNION ALL SELECT 'offer_outcomes', count(*) FROM offer_outcomes
UNION ALL SELECT 'offer_acceptance_by_department', count(*) FROM offer_acceptance_by_department
UNION ALL SELECT 'headcount_vs_plan', count(*) FROM headcount_vs_plan
UNION ALL SELECT 'headcount_variance_trend', count(*) FROM headcount_variance_trend
UNION ALL SELECT 'attrition_by_department', count(*) FROM attrition_by_department
UNION ALL SELECT 'attrition_by_tenure', count(*) FROM attrition_by_tenure
