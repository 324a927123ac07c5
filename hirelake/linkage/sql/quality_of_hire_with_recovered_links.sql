WITH staff AS (
    SELECT employee_id, ats_candidate_id AS candidate_id, true AS direct FROM silver_employees
    UNION ALL
    SELECT employee_id, candidate_id, false FROM link_employees_to_candidates WHERE link_status = 'CONFIRMED'
), credited AS (
    SELECT source, direct, (SELECT avg(rating) FROM silver_performance r WHERE r.employee_id = s.employee_id) AS quality
    FROM staff s
    JOIN silver_applications USING (candidate_id)
    WHERE hired
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY application_date DESC NULLS LAST, application_id) = 1
)
SELECT source AS source_name, count(*) FILTER (direct) AS direct_hires, count(*) FILTER (NOT direct) AS recovered_hires,
       count(quality) AS rated_hires, avg(quality) AS avg_quality_of_hire,
       avg(quality) FILTER (direct) AS avg_quality_direct
FROM credited
GROUP BY source
