UNPIVOT (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT '2025-07-01' AS as_of_date, '2025-06' AS first_month, '2025-12' AS last_month,
               500 AS headcount_target, 6 AS lookback_months, staff AS active_headcount,
               {half_even: hires; hire_months; 100}::DECIMAL(20, 2) AS base_monthly_hires,
               {half_even: exits; exit_months; 100}::DECIMAL(20, 2) AS base_monthly_attrition,
               {half_even: hires * exit_months - exits * hire_months; hire_months * exit_months; 100}::DECIMAL(20, 2)
                   AS base_net_monthly_growth,
               1.0 AS base_hire_multiplier, 1.0 AS base_attrition_multiplier,
               1.2 AS optimistic_hire_multiplier, 0.9 AS optimistic_attrition_multiplier,
               0.85 AS pessimistic_hire_multiplier, 1.2 AS pessimistic_attrition_multiplier
        FROM company_rates)
) ON COLUMNS(*) INTO NAME assumption VALUE value
