WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER ((s.from_stage, s.to_stage) IS DISTINCT FROM (b.from_stage, b.to_stage)) AS "ATS-01",
           count(*) FILTER (event_id IN (SELECT event_id FROM chronology_errors)) AS "ATS-06",
           count(*) FILTER (s.rejection_reason = 'REASON_NOT_RECORDED') AS "ATS-08",
           count(*) FILTER (dq_stage_skip_flag <> '') AS "ATS-09"
    FROM silver_stage_events s JOIN (SELECT DISTINCT * FROM bronze_stage_events) b USING (event_id)
    UNION ALL BY NAME
    SELECT count(*) AS total_rows,
           count(s.application_date) FILTER (b.application_date LIKE '%/%') AS "ATS-02",
           count(*) FILTER (s.source IS DISTINCT FROM b.source) AS "ATS-05"
    FROM silver_applications s JOIN bronze_applications b USING (application_id)
    UNION ALL BY NAME
    SELECT count(*) AS total_rows, count(*) FILTER (regexp_matches(offer_amount, '[^0-9]')) AS "ATS-03"
    FROM bronze_offers
    UNION ALL BY NAME
    SELECT count(*) AS total_rows, count(*) FILTER (dq_duplicate_flag <> '') AS "ATS-04" FROM silver_candidates
    UNION ALL BY NAME
    SELECT count(*) AS total_rows, count(*) FILTER (dq_unclosed_flag <> '') AS "ATS-07" FROM silver_jobs
    UNION ALL BY NAME
    SELECT count(*) AS total_rows,
           count(*) FILTER (salary_dq_flag <> '') AS "HRIS-01",
           count(*) FILTER (department_canonical IS DISTINCT FROM b.department) AS "HRIS-02",
           count(*) - count(b.ats_candidate_id) AS "HRIS-03",
           count(*) FILTER (pre_ats) AS "HRIS-04",
           count(*) FILTER ({fold: b.status} = 'terminated' AND b.termination_reason IS NULL) AS "HRIS-05",
           count(*) FILTER (is_remote OR b.location_city IS NULL OR b.location_country IS NULL) AS "HRIS-06"
    FROM silver_employees JOIN bronze_employees b USING (employee_id)
    UNION ALL BY NAME
    SELECT count(*) AS total_rows,
           count(*) FILTER (department_canonical IS DISTINCT FROM department) AS "PLAN-01",
           count(*) FILTER (dq_plan_flag <> '') AS "PLAN-02",
           count(*) FILTER (headcount_emergency_approved > 0) AS "PLAN-03"
    FROM silver_headcount_plan
)
SELECT issue_code, affected_rows, total_rows, 100 * affected_rows / nullif(total_rows, 0) AS affected_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME issue_code VALUE affected_rows)
