SELECT *
FROM (SELECT min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS avg_rating,
             count(*) - count(rating) AS null_ratings
      FROM silver_performance)
POSITIONAL JOIN (SELECT min(old_salary) AS min_old_salary, max(new_salary) AS max_new_salary,
                        avg(new_salary - old_salary) AS avg_increase,
                        count(*) - count(new_salary - old_salary) AS null_salaries
                 FROM silver_compensation)
