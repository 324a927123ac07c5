WITH kept AS (
    SELECT department_canonical, rating, {fold: termination_reason} AS reason,
           coalesce({fold: status} = 'terminated', false) AS terminated,
           terminated AND termination_date - submitted_date BETWEEN 1 AND 90 AS is_exit
    FROM (SELECT DISTINCT * FROM silver_performance)
    JOIN silver_employees USING (employee_id)
    WHERE rating BETWEEN 1 AND 5 AND submitted_date <= DATE '2025-04-02'
      AND if(termination_date IS NULL, NOT terminated, termination_date > submitted_date)
)
SELECT department_canonical, rating, count(*) AS reviews, count(*) FILTER (is_exit) AS exits,
       count(*) FILTER (is_exit AND reason = 'voluntary_resignation') AS voluntary,
       count(*) FILTER (is_exit AND reason IN ('involuntary_performance', 'involuntary_restructuring')) AS involuntary,
       count(*) FILTER (is_exit AND reason = 'unknown') AS unknown_reason, 100 * exits / reviews AS exit_pct
FROM kept
GROUP BY department_canonical, rating
