WITH observed AS (
    SELECT department_canonical,
           coalesce(status = 'terminated' AND termination_date <= DATE '2025-07-01', false) AS has_left,
           if(has_left, termination_date, DATE '2025-07-01') AS end_date,
           date_diff('month', start_date, end_date)::INT AS tenure_months
    FROM staff_by_hr_department
    WHERE start_date <= end_date AND NOT coalesce(status = 'terminated' AND termination_date IS NULL, false)
), exits AS (
    SELECT department_canonical, tenure_months, count(*) AS leavers FROM observed WHERE has_left GROUP BY ALL
), steps AS (
    SELECT department_canonical, tenure_months,
           (SELECT count(*) FROM observed o
            WHERE o.department_canonical IS NOT DISTINCT FROM x.department_canonical
              AND o.tenure_months >= x.tenure_months) AS at_risk,
           leavers
    FROM exits x
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY department_canonical ORDER BY tenure_months) AS retention
FROM steps
