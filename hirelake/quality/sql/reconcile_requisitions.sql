WITH confirmed AS (
    SELECT job_id, count(DISTINCT employee_id) AS n, max(start_date) AS last_start
    FROM silver_applications
    JOIN silver_employees ON ats_candidate_id = candidate_id
    WHERE hired AND start_date IS NOT NULL
    GROUP BY job_id
)
SELECT job_id, status AS original_status, if(closes, 'filled', status) AS status,
       if(closes, last_start, requisition_close_date) AS requisition_close_date,
       coalesce(n, 0) AS confirmed_hires, if(closes, 'STATUS_MISMATCH', '') AS dq_flag
FROM (SELECT *, status = 'open' AND n > 0 AS closes FROM silver_jobs LEFT JOIN confirmed USING (job_id))
