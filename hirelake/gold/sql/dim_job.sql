SELECT job_id AS job_key, job_title, department, department_key, location, job_level, employment_type,
       hiring_manager_id, recruiter_id, headcount_approved, status, requisition_open_date, requisition_close_date,
       target_fill_date, (requisition_close_date - requisition_open_date)::INT AS days_open, dq_unclosed_flag
FROM silver_jobs
LEFT JOIN dim_department ON {fold: canonical_name} = {fold: department}
