WITH given AS (
    SELECT plan_id, {trim: department} AS department, {trim: quarter} AS quarter, headcount_approved,
           headcount_actual, notes, dq_plan_flag, false AS is_placeholder
    FROM silver_headcount_plan
)
SELECT * FROM given
UNION ALL
SELECT NULL, department, quarter, NULL, NULL, quarter[:2] || ' plan not submitted', 'PLAN_NOT_SUBMITTED', true
FROM (SELECT a.department, b.quarter FROM given a, given b EXCEPT SELECT department, quarter FROM given)
WHERE department IS NOT NULL AND quarter IS NOT NULL
