SELECT listing,
       row_number() OVER (PARTITION BY listing ORDER BY quarter_start_date NULLS FIRST, plan_id)::INT AS position,
       plan_id, finance_department AS department, quarter, headcount_approved, headcount_emergency_approved,
       headcount_total_approved, headcount_actual, dq_plan_flag
FROM (SELECT 'adjusted_department' AS listing, * FROM fact_headcount
      WHERE {fold: finance_department} = 'engineering & product'
      UNION ALL SELECT 'not_submitted', * FROM fact_headcount WHERE dq_plan_flag = 'PLAN_NOT_SUBMITTED')
