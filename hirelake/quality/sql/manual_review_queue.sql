WITH stages AS (SELECT spelling FROM name_aliases WHERE kind = 'stage'),
     sources AS (SELECT spelling FROM name_aliases WHERE kind = 'source'),
     paired(id, other) AS (SELECT candidate_id, match_candidate_id FROM duplicate_candidate_pairs
                           UNION ALL SELECT match_candidate_id, candidate_id FROM duplicate_candidate_pairs)
SELECT 'stage_events' AS table_name, event_id AS record_id, 'UNMAPPED_STAGE' AS flag, 'ATS-01' AS issue_code,
       NULL::VARCHAR AS related_id
FROM bronze_stage_events WHERE {fold: from_stage} NOT IN (FROM stages) OR {fold: to_stage} NOT IN (FROM stages)
UNION SELECT 'stage_events', event_id, resolution, 'ATS-02', NULL
      FROM resolve_ambiguous_dates WHERE resolution = 'DATE_AMBIGUOUS'
UNION SELECT 'offers', offer_id, dq_amount_flag, 'ATS-03', NULL FROM silver_offers WHERE dq_amount_flag <> ''
UNION SELECT 'candidates', id, 'PROBABLE_DUPLICATE', 'ATS-04', min(other) FROM paired GROUP BY id
UNION SELECT 'applications', application_id, 'UNMAPPED_SOURCE', 'ATS-05', NULL
      FROM bronze_applications WHERE {fold: source} NOT IN (FROM sources)
UNION SELECT 'employees', employee_id, salary_flag, 'HRIS-01', NULL
      FROM salary_band_check WHERE salary_flag = 'SALARY_REVIEW_NEEDED'
UNION SELECT 'employees', employee_id, link_status, 'HRIS-03', candidate_id
      FROM link_employees_to_candidates WHERE link_status = 'PROBABLE_MATCH'
UNION SELECT 'employees', employee_id, location_country, 'HRIS-06', NULL
      FROM silver_employees WHERE location_country = 'LOCATION_UNKNOWN'
UNION SELECT 'headcount_plan', plan_id, dq_plan_flag, 'PLAN-02', NULL
      FROM silver_headcount_plan WHERE dq_plan_flag <> ''
