WITH counts (table_name, silver_rows, flagged_rows) AS (
    SELECT 'silver_jobs', count(*), count(nullif(dq_unclosed_flag, '')) FROM silver_jobs
    UNION ALL SELECT 'silver_candidates', count(*), count(nullif(dq_duplicate_flag, '')) FROM silver_candidates
    UNION ALL SELECT 'silver_applications', count(*), 0 FROM silver_applications
    UNION ALL SELECT 'silver_stage_events', count(*), count(nullif(dq_stage_skip_flag, '')) FROM silver_stage_events
    UNION ALL SELECT 'silver_offers', count(*), count(nullif(dq_amount_flag, '')) FROM silver_offers
    UNION ALL SELECT 'silver_employees', count(*), count(nullif(salary_dq_flag, '')) FROM silver_employees
    UNION ALL SELECT 'silver_performance', count(*), 0 FROM silver_performance
    UNION ALL SELECT 'silver_compensation', count(*), 0 FROM silver_compensation
    UNION ALL SELECT 'silver_headcount_plan', count(*), count(nullif(dq_plan_flag, '')) FROM silver_headcount_plan
)
SELECT table_name, silver_rows AS bronze_rows, silver_rows, flagged_rows FROM counts
