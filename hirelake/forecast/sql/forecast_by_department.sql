SELECT department_hris, conformed, canonical AS department, current_headcount,
       {half_even: joined; 6; 10} AS avg_monthly_hires,
       {half_even: exits; 6; 10} AS avg_monthly_attrition,
       {half_even: joined - exits; 6; 10} AS net_monthly_growth,
       open_headcount,
       {half_even: 6 * current_headcount + 7 * (joined - exits); 6; 1}::BIGINT AS projected_year_end,
       projected_year_end - current_headcount AS headcount_change
FROM department_rates
