SELECT plan_id, department,
       coalesce((SELECT string_agg(canonical_name, ' / ' ORDER BY canonical_name DESC)
                 FROM departments WHERE {fold: finance_name} = {fold: department}),
                {trim: department}) AS department_canonical,
       quarter,
       {count: p.headcount_approved} AS headcount_approved,
       {count: p.headcount_actual} AS headcount_actual,
       if({fold: department} = 'engineering & product' AND {fold: quarter} = 'q2_2024', 7, 0)
           AS headcount_emergency_approved,
       {count: p.headcount_approved} + headcount_emergency_approved AS headcount_total_approved,
       notes,
       if(p.headcount_approved IS NULL, 'PLAN_NOT_SUBMITTED', '') AS dq_plan_flag
FROM bronze_headcount_plan p
