SELECT job_id, job_title, department, location, employment_type,
       {iso: requisition_open_date} AS requisition_open_date,
       {iso: requisition_close_date} AS requisition_close_date,
       {iso: target_fill_date} AS target_fill_date,
       hiring_manager_id, recruiter_id,
       {whole: headcount_approved} AS headcount_approved,
       {fold: status} AS status,
       job_level,
       if({fold: status} = 'open' AND DATE '2025-07-01' - {iso: requisition_open_date} > 120,
          'POSSIBLY_UNCLOSED', '') AS dq_unclosed_flag
FROM bronze_job_requisitions
