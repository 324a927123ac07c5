SELECT quarter, sum(headcount_total_approved)::BIGINT AS total_approved, sum(headcount_actual)::BIGINT AS total_actual,
       sum(headcount_variance)::BIGINT AS total_variance,
       {half_up: 100 * total_variance; total_approved; 10} AS overall_variance_pct,
       count(*) FILTER (headcount_variance > 0) AS depts_above_plan,
       count(*) FILTER (headcount_variance < 0) AS depts_below_plan,
       count(*) FILTER (headcount_variance = 0) AS depts_on_plan
FROM headcount_vs_plan
GROUP BY quarter
