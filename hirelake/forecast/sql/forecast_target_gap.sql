SELECT scenario, closing_headcount AS year_end_headcount, gap_to_target, pct_of_target,
       staff::BIGINT AS current_headcount,
       {half_even: hires; hire_months; 10} AS current_monthly_hires,
       {half_even: 500 - staff; 7; 10} AS required_monthly_hires,
       {half_even: (500 - staff) * hire_months - 7 * hires; 7 * hire_months; 10} AS monthly_hiring_gap
FROM headcount_forecast
JOIN company_rates ON month_date = DATE '2025-12-01'
