SELECT department, count(*) AS current_headcount FROM staff_by_hr_department WHERE status = 'active' GROUP BY department
