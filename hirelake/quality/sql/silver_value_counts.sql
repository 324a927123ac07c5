WITH cells (table_name, column_name, value) AS (
    SELECT 'silver_jobs', 'status', status FROM silver_jobs
    UNION ALL SELECT 'silver_jobs', 'dq_unclosed_flag', dq_unclosed_flag FROM silver_jobs
    UNION ALL SELECT 'silver_candidates', 'dq_duplicate_flag', dq_duplicate_flag FROM silver_candidates
    UNION ALL SELECT 'silver_applications', 'source', source FROM silver_applications
    UNION ALL SELECT 'silver_stage_events', 'dq_date_sequence_flag', dq_date_sequence_flag FROM silver_stage_events
    UNION ALL SELECT 'silver_stage_events', 'dq_stage_skip_flag', dq_stage_skip_flag FROM silver_stage_events
    UNION ALL SELECT 'silver_stage_events', 'rejection_reason', rejection_reason FROM silver_stage_events
              WHERE {fold: event_type} = 'rejected'
    UNION ALL SELECT 'silver_employees', 'pre_ats', pre_ats::VARCHAR FROM silver_employees
    UNION ALL SELECT 'silver_employees', 'salary_dq_flag', salary_dq_flag FROM silver_employees
    UNION ALL SELECT 'silver_employees', 'termination_reason', termination_reason FROM silver_employees
              WHERE {fold: status} = 'terminated'
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
