WITH keys (table_name, column_name, key_value) AS (
    SELECT 'silver_applications', 'job_id', job_id FROM silver_applications
    UNION ALL SELECT 'silver_applications', 'candidate_id', candidate_id FROM silver_applications
    UNION ALL SELECT 'silver_applications', 'source', source FROM silver_applications
    UNION ALL SELECT 'silver_stage_events', 'application_id', application_id FROM silver_stage_events
    UNION ALL SELECT 'silver_offers', 'application_id', application_id FROM silver_offers
    UNION ALL SELECT 'silver_employees', 'ats_candidate_id', ats_candidate_id FROM silver_employees
), counted AS (
    SELECT *, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY table_name, column_name) AS table_rows
    FROM keys GROUP BY table_name, column_name, key_value
)
SELECT * EXCLUDE (table_rows), 100 * row_count / table_rows AS pct_of_rows
FROM counted
WHERE 100 * row_count >= table_rows
