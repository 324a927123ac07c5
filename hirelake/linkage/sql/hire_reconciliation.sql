WITH hired AS (
    SELECT application_id, candidate_id, department, job_level, hired_date,
           (SELECT max(o.accepted_date) FROM silver_offers o
            WHERE o.application_id = a.application_id AND offer_status = 'accepted') AS acceptance
    FROM silver_applications a
    JOIN milestone_dates USING (application_id)
    LEFT JOIN silver_jobs USING (job_id)
), paired AS (
    SELECT application_id, employee_id, e.pre_ats, abs(hire_date - acceptance)::INT AS gap,
           {fold: e.department_canonical} <> {fold: h.department} AS department_differs,
           {fold: e.job_level} <> {fold: h.job_level} AS level_differs,
           start_date <> hired_date AS start_differs
    FROM silver_employees e
    LEFT JOIN link_employees_to_candidates l USING (employee_id)
    LEFT JOIN hired h
        ON h.candidate_id = coalesce(ats_candidate_id, if(link_status = 'CONFIRMED', l.candidate_id, NULL))
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY gap NULLS LAST, application_id) = 1
)
SELECT application_id, employee_id,
       CASE WHEN application_id IS NULL THEN 'NO_HIRE'
            WHEN row_number() OVER (PARTITION BY application_id ORDER BY gap NULLS LAST, employee_id) = 1 THEN 'MATCHED'
            ELSE 'EXTRA_EMPLOYEE' END AS finding,
       gap AS gap_days, department_differs, level_differs, start_differs
FROM paired
WHERE application_id IS NOT NULL OR NOT pre_ats
UNION ALL
SELECT application_id, NULL, 'NO_EMPLOYEE', NULL, NULL, NULL, NULL
FROM hired ANTI JOIN paired USING (application_id)
