SELECT finance_name AS finance_department, quarter_label AS quarter, quarter_end,
       CASE WHEN quarter_end <= DATE '2025-07-01' THEN (
           SELECT count(*) FROM staff_by_hr_department e
           WHERE e.finance_name = f.finance_name
             AND start_date <= quarter_end AND coalesce(termination_date > quarter_end, true)) END AS headcount
FROM plan_quarters, (SELECT DISTINCT finance_name FROM departments) f
