WITH best_offers AS (
    SELECT * FROM silver_offers
    QUALIFY row_number() OVER (
        PARTITION BY application_id
        ORDER BY list_position(['accepted', 'declined', 'rescinded'], offer_status) NULLS LAST, offer_id) = 1
)
SELECT a.application_id, candidate_id AS candidate_key, job_id AS job_key, source_key, department_key,
       {date_key: application_date} AS application_date_key, {date_key: start_date} AS hired_date_key,
       application_date, current_stage, hired, rejected, withdrawn, start_date AS hired_date,
       (start_date - application_date)::INT AS days_to_hire, (offer_date - application_date)::INT AS days_to_offer,
       offer_amount, offer_currency, offer_status, equity_offered, source AS source_name, source_category,
       j.job_title, j.job_level, j.department, recruiter_id, hiring_manager_id,
       (SELECT avg(rating) FROM silver_performance r WHERE r.employee_id = e.employee_id) AS avg_performance_rating,
       false AS pre_ats
FROM silver_applications a
LEFT JOIN silver_employees e ON ats_candidate_id = if(hired, candidate_id, NULL)
LEFT JOIN dim_job j ON j.job_key = job_id
LEFT JOIN dim_source s ON s.source_name = source
LEFT JOIN best_offers USING (application_id)
