SELECT (SELECT coalesce(sum(current_headcount), 0) FROM active_headcount) AS staff,
       (SELECT coalesce(sum(hires), 0) FROM monthly_hires) AS hires,
       (SELECT greatest(count(DISTINCT month), 1) FROM monthly_hires) AS hire_months,
       (SELECT coalesce(sum(terminations), 0) FROM monthly_attrition) AS exits,
       (SELECT greatest(count(DISTINCT month), 1) FROM monthly_attrition) AS exit_months
