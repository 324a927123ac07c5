SELECT * EXCLUDE (grain, job_level, source_name, source_category) FROM funnel_measures WHERE grain = 'department'
