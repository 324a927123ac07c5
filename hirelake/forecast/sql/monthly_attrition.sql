SELECT strftime(termination_date, '%Y-%m') AS month, department, termination_reason, count(*) AS terminations
FROM staff_by_hr_department
WHERE status = 'terminated' AND termination_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY ALL
