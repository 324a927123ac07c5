SELECT canonical_name AS department, calendar_date,
       count(*) FILTER (start_date <= calendar_date AND coalesce(termination_date > calendar_date, true)) AS headcount,
       count(*) FILTER (start_date = calendar_date) AS joiners,
       count(*) FILTER (termination_date = calendar_date) AS leavers
FROM departments
JOIN dim_date ON calendar_date BETWEEN DATE '2024-01-01' AND DATE '2025-07-01'
LEFT JOIN silver_employees
    ON department_canonical = canonical_name AND start_date < coalesce(termination_date, DATE 'infinity')
GROUP BY canonical_name, calendar_date
