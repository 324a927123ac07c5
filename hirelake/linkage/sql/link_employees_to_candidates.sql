WITH acceptances AS (
    SELECT candidate_key, accepted_date FROM fact_offers WHERE is_accepted
)
SELECT employee_id, candidate_id, abs(hire_date - accepted_date)::INT AS gap_days,
       CASE WHEN candidate_id IS NULL THEN 'NO_MATCH' WHEN gap_days <= 7 THEN 'CONFIRMED' ELSE 'PROBABLE_MATCH' END
           AS link_status,
       pre_ats
FROM silver_employees e
LEFT JOIN silver_candidates c
    ON nullif({fold: e.first_name}, '') = {fold: c.first_name} AND nullif({fold: e.last_name}, '') = {fold: c.last_name}
LEFT JOIN acceptances ON candidate_key = candidate_id
WHERE ats_candidate_id IS NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY gap_days NULLS LAST, candidate_id) = 1
