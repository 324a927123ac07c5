WITH raw(table_name, record_id, cells) AS (
    SELECT 'job_requisitions', job_id, to_json(r) FROM bronze_job_requisitions r
    UNION SELECT 'candidates', candidate_id, to_json(r) FROM bronze_candidates r
    UNION SELECT 'applications', application_id, to_json(r) FROM bronze_applications r
    UNION SELECT 'stage_events', event_id, to_json(r) FROM bronze_stage_events r
    UNION SELECT 'offers', offer_id, to_json(r) FROM bronze_offers r
    UNION SELECT 'employees', employee_id, to_json(r) FROM bronze_employees r
    UNION SELECT 'performance_reviews', review_id, to_json(r) FROM bronze_performance_reviews r
    UNION SELECT 'compensation_changes', change_id, to_json(r) FROM bronze_compensation_changes r
    UNION SELECT 'headcount_plan', plan_id, to_json(r) FROM bronze_headcount_plan r
), clean(table_name, record_id, typed) AS (
    SELECT 'job_requisitions', job_id, to_json(s) FROM silver_jobs s
    UNION SELECT 'candidates', candidate_id, to_json(s) FROM silver_candidates s
    UNION SELECT 'applications', application_id, to_json(s) FROM silver_applications s
    UNION SELECT 'stage_events', event_id, to_json(s) FROM silver_stage_events s
    UNION SELECT 'offers', offer_id, to_json(s) FROM silver_offers s
    UNION SELECT 'employees', employee_id, to_json(s) FROM silver_employees s
    UNION SELECT 'performance_reviews', review_id, to_json(s) FROM silver_performance s
    UNION SELECT 'compensation_changes', change_id, to_json(s) FROM silver_compensation s
    UNION SELECT 'headcount_plan', plan_id, to_json(s) FROM silver_headcount_plan s
), tested AS (
    SELECT table_name, record_id, column_name, cells ->> column_name AS value, typed, CASE
        WHEN column_name IN ('hired', 'rejected', 'withdrawn', 'equity_offered') THEN ['true', 'false']
        WHEN column_name = 'status' AND table_name = 'employees' THEN ['active', 'terminated', 'on_leave', 'on_notice']
        WHEN column_name = 'status' THEN ['open', 'filled', 'cancelled', 'on_hold']
        WHEN column_name = 'offer_status' THEN ['extended', 'accepted', 'declined', 'rescinded', 'expired']
        WHEN column_name = 'event_type' THEN ['advanced', 'rejected', 'withdrawn']
        WHEN column_name = 'employment_type' THEN ['full_time', 'contractor', 'part_time']
        WHEN column_name = 'job_level' THEN ['ic1', 'ic2', 'ic3', 'manager', 'senior_manager', 'director', 'vp']
        WHEN column_name = 'salary_type' THEN ['annual', 'monthly']
        WHEN column_name = 'decline_reason'
            THEN ['compensation', 'competing_offer', 'location', 'role_fit', 'personal_reasons', 'no_response']
        WHEN column_name = 'termination_reason' THEN ['voluntary_resignation', 'involuntary_performance',
            'involuntary_restructuring', 'end_of_contract', 'retirement']
        WHEN column_name = 'change_reason' THEN ['promotion', 'merit_increase', 'market_adjustment', 'role_change']
        WHEN column_name LIKE '%currency' THEN ['eur', 'gbp', 'usd', 'pln']
        WHEN column_name = 'gender' THEN ['m', 'f', 'non_binary', 'prefer_not_to_say']
        WHEN column_name = 'department' THEN CASE table_name
            WHEN 'job_requisitions' THEN (SELECT list({fold: canonical_name}) FROM departments)
            WHEN 'employees' THEN (SELECT list({fold: hris_name}) FROM departments)
            ELSE (SELECT list({fold: finance_name}) FROM departments) END
        END AS allowed
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM raw JOIN clean USING (table_name, record_id))
)
SELECT table_name, record_id, column_name, CASE
    WHEN regexp_matches(column_name, '_date$|_amount$|_salary$|^headcount_|^rating$')
        AND json_type(typed, column_name) = 'NULL' THEN 'UNREADABLE'
    WHEN column_name = 'start_date' AND (typed ->> 'start_date') < (typed ->> 'hire_date') THEN 'START_BEFORE_HIRE'
    WHEN column_name = 'rating' AND (typed ->> 'rating')::INT NOT BETWEEN 1 AND 5 THEN 'NOT_ALLOWED'
    WHEN NOT list_contains(allowed, {fold: value}) THEN 'NOT_ALLOWED'
    END AS rule, value
FROM tested
WHERE value IS NOT NULL AND rule IS NOT NULL
