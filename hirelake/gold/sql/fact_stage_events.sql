SELECT event_id, application_id, from_stage, to_stage, event_date, event_type, rejection_reason,
       dq_date_sequence_flag, dq_stage_skip_flag, job_key, department, job_level, recruiter_id, department_key,
       {date_key: event_date} AS event_date_key,
       if(dq_stage_skip_flag = '', lead(event_date) OVER journey - event_date, NULL)::INT AS days_in_stage,
       hired AS application_hired
FROM silver_stage_events
LEFT JOIN silver_applications USING (application_id)
LEFT JOIN dim_job ON job_key = job_id
WINDOW journey AS (PARTITION BY application_id ORDER BY event_date NULLS FIRST, event_id)
