SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_department', count(*) FROM dim_department
UNION ALL SELECT 'dim_source', count(*) FROM dim_source
UNION ALL SELECT 'dim_job', count(*) FROM dim_job
UNION ALL SELECT 'dim_candidate', count(*) FROM dim_candidate
UNION ALL SELECT 'fact_applications', count(*) FROM fact_applications
UNION ALL SELECT 'fact_stage_events', count(*) FROM fact_stage_events
UNION ALL SELECT 'fact_offers', count(*) FROM fact_offers
UNION ALL SELECT 'fact_headcount', count(*) FROM fact_headcount
