WITH figures AS (
    SELECT f.finance_name, q.quarter,
           (SELECT coalesce(sum(6 * current_headcount + k * (joined - exits)), 0) FROM department_rates d
            WHERE conformed AND d.finance_name = f.finance_name) AS sixths,
           (SELECT sum(headcount_total_approved) FROM silver_headcount_plan p
            WHERE {fold: department} = {fold: f.finance_name} AND {fold: p.quarter} = lower(q.quarter)) AS planned
    FROM (SELECT DISTINCT finance_name FROM departments) f, (VALUES ('Q3_2025', 4), ('Q4_2025', 7)) q (quarter, k)
)
SELECT finance_name AS finance_department, quarter, {half_even: sixths; 6; 1}::BIGINT AS projected_headcount,
       planned::BIGINT AS planned_headcount, projected_headcount - planned_headcount AS variance,
       if(planned IS NULL, 'plan not available', 'planned') AS plan_status
FROM figures
