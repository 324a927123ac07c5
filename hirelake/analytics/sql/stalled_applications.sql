SELECT application_id, job_id, recruiter_id, hiring_manager_id, maps_to AS stage, current_stage_date,
       len([n FOR n IN range(DATE '2025-07-01' - current_stage_date)
            IF maps_to <> 'Resume Screen' OR isodow(DATE '2025-07-01' - n::INT) <= 5])::INT AS waited_days,
       [0, 5, 7, 7, 14, 7, 7, 5, 2, 3][{order: maps_to} + 1] AS allowed_days
FROM silver_applications
JOIN terminal_outcomes USING (application_id)
JOIN name_aliases ON kind = 'stage' AND spelling = {fold: current_stage}
LEFT JOIN silver_jobs USING (job_id)
WHERE outcome = 'In Progress' AND waited_days > allowed_days
