SELECT plan_id, department AS finance_department, department_canonical, quarter, headcount_approved,
       headcount_emergency_approved, headcount_total_approved, headcount_actual, dq_plan_flag,
       headcount_actual - headcount_total_approved AS headcount_variance,
       if(headcount_total_approved > 0, 100 * headcount_variance::DOUBLE / headcount_total_approved, NULL)
           AS headcount_variance_pct,
       CASE WHEN regexp_full_match(code, 'q[1-4]_\d\d\d\d') AND code NOT LIKE '%0000'
            THEN make_date(code[4:]::INT, code[2]::INT * 3 - 2, 1) END AS quarter_start_date,
       {date_key: quarter_start_date} AS quarter_date_key
FROM (SELECT *, {fold: quarter} AS code FROM silver_headcount_plan)
