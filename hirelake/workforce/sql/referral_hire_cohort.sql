SELECT employee_id, ats_candidate_id, department_canonical, job_level, start_date, status
FROM silver_employees
WHERE ats_candidate_id IN (SELECT candidate_id FROM silver_applications WHERE hired AND source = 'Employee Referral')
