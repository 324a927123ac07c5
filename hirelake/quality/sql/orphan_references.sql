WITH ids AS (
    SELECT 'candidates' AS parent, candidate_id AS id FROM bronze_candidates
    UNION ALL SELECT 'job_requisitions', job_id FROM bronze_job_requisitions
    UNION ALL SELECT 'applications', application_id FROM bronze_applications
    UNION ALL SELECT 'employees', employee_id FROM bronze_employees
), links (child_table, child_column, parent, cells) AS (
    SELECT 'applications', 'candidate_id', 'candidates', list(candidate_id) FROM bronze_applications
    UNION ALL SELECT 'applications', 'job_id', 'job_requisitions', list(job_id) FROM bronze_applications
    UNION ALL SELECT 'stage_events', 'application_id', 'applications', list(application_id) FROM bronze_stage_events
    UNION ALL SELECT 'offers', 'application_id', 'applications', list(application_id) FROM bronze_offers
    UNION ALL SELECT 'employees', 'ats_candidate_id', 'candidates', list(ats_candidate_id) FROM bronze_employees
    UNION ALL SELECT 'employees', 'manager_id', 'employees', list(manager_id) FROM bronze_employees
    UNION ALL SELECT 'performance_reviews', 'employee_id', 'employees', list(employee_id)
              FROM bronze_performance_reviews
    UNION ALL SELECT 'performance_reviews', 'reviewer_id', 'employees', list(reviewer_id)
              FROM bronze_performance_reviews
    UNION ALL SELECT 'compensation_changes', 'employee_id', 'employees', list(employee_id)
              FROM bronze_compensation_changes
), orphans AS (
    SELECT child_table, child_column, count(id) AS n_rows, count(DISTINCT id) AS n_ids
    FROM (SELECT child_table, child_column, parent, unnest(cells) AS id FROM links)
    ANTI JOIN ids USING (parent, id)
    GROUP BY ALL
)
SELECT child_table, child_column, coalesce(len(cells), 0) AS child_rows,
       coalesce(len(cells) - list_count(cells), 0) AS null_rows,
       coalesce(n_rows, 0) AS orphan_rows, coalesce(n_ids, 0) AS orphan_ids
FROM links
LEFT JOIN orphans USING (child_table, child_column)
