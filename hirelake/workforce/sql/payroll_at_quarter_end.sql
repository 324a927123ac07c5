WITH changes AS (
    SELECT * FROM silver_compensation WHERE change_date IS NOT NULL AND new_salary - old_salary IS NOT NULL
), salaries AS (
    SELECT quarter_end, department_canonical, salary_currency, coalesce(
        (SELECT new_salary FROM changes c WHERE c.employee_id = e.employee_id AND change_date <= quarter_end
         ORDER BY change_date DESC, change_id DESC LIMIT 1),
        (SELECT old_salary FROM changes c WHERE c.employee_id = e.employee_id AND change_date > quarter_end
         ORDER BY change_date, change_id LIMIT 1),
        salary_amount) AS salary
    FROM silver_employees e
    JOIN plan_quarters ON start_date <= quarter_end AND coalesce(termination_date > quarter_end, true)
    WHERE quarter_end <= DATE '2025-07-01'
)
SELECT quarter_end, department_canonical, salary_currency, count(*) AS headcount,
       count(*) - count(salary) AS without_salary, coalesce(sum(salary), 0)::DECIMAL(25, 2) AS annual_payroll
FROM salaries
GROUP BY ALL
