SELECT finance_department, quarter, headcount_total_approved, headcount_actual, headcount_variance,
       {half_up: 100::BIGINT * headcount_variance; greatest(headcount_total_approved, 0)::BIGINT; 10} AS variance_pct,
       headcount_emergency_approved, dq_plan_flag
FROM fact_headcount
WHERE headcount_total_approved IS NOT NULL
