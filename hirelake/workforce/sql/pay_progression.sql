SELECT change_id, employee_id, row_number() OVER history::INT AS change_number, change_date AS valid_from,
       lead(change_date) OVER history AS valid_to, change_reason, old_salary, new_salary,
       if(old_salary > 0, 100 * (new_salary - old_salary) / old_salary, NULL) AS raise_pct,
       if(first(old_salary) OVER history > 0,
          100 * (new_salary - first(old_salary) OVER history) / first(old_salary) OVER history, NULL)
           AS total_growth_pct,
       coalesce(old_salary <> lag(new_salary) OVER history, false) AS chain_break
FROM (SELECT DISTINCT * FROM silver_compensation)
WHERE employee_id IS NOT NULL AND change_date IS NOT NULL AND old_salary IS NOT NULL AND new_salary IS NOT NULL
WINDOW history AS (PARTITION BY employee_id ORDER BY change_date, change_id)
