WITH members AS (
    SELECT plan_id, canonical_name AS department, quarter, headcount_total_approved::BIGINT AS total,
           (SELECT count(*) FROM silver_employees e
            WHERE e.department_canonical = canonical_name AND start_date < quarter_start_date + INTERVAL 3 MONTH
              AND coalesce(termination_date >= quarter_start_date + INTERVAL 3 MONTH, true)) AS staff
    FROM fact_headcount
    JOIN departments ON {fold: finance_name} = {fold: finance_department}
    WHERE quarter_start_date IS NOT NULL
), weighted AS (
    SELECT *, if(max(staff) OVER (PARTITION BY plan_id) = 0, 1, staff) AS weight FROM members
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY plan_id) AS weights, floor(total * weight / weights)::BIGINT AS whole
    FROM weighted
)
SELECT plan_id, department, quarter, staff,
       (whole + (row_number() OVER (PARTITION BY plan_id ORDER BY total * weight - whole * weights DESC, department)
                 <= total - sum(whole) OVER (PARTITION BY plan_id))::INT)::INT AS allocated_headcount
FROM shares
