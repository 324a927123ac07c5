SELECT department, count(*) AS total_employees, count(*) FILTER (status = 'terminated') AS total_terminated,
       {half_up: 100 * total_terminated; count(*); 10} AS attrition_rate_pct,
       count(*) FILTER (termination_reason = 'voluntary_resignation') AS voluntary,
       count(*) FILTER (termination_reason IN ('involuntary_performance', 'involuntary_restructuring')) AS involuntary,
       count(*) FILTER (termination_reason = 'unknown') AS unknown_reason,
       {half_up: sum(tenure); count(tenure); 10} AS avg_tenure_months
FROM (SELECT *, date_diff('month', start_date, if(status = 'terminated', termination_date, DATE '2025-07-01')) AS tenure
      FROM staff_by_hr_department)
GROUP BY department
