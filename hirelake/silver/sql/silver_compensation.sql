SELECT * REPLACE ({iso: change_date} AS change_date,
                  {money: old_salary} AS old_salary,
                  {money: new_salary} AS new_salary)
FROM bronze_compensation_changes
