SELECT offer_id, application_id, candidate_id AS candidate_key, job_id AS job_key, department, job_level,
       recruiter_id, department_key,
       {date_key: offer_date} AS offer_date_key, {date_key: accepted_date} AS accepted_date_key,
       offer_date, accepted_date, offer_amount, offer_currency, offer_status, equity_offered, decline_reason,
       (accepted_date - offer_date)::INT AS days_to_accept, coalesce(offer_status = 'accepted', false) AS is_accepted
FROM silver_offers
LEFT JOIN silver_applications USING (application_id)
LEFT JOIN dim_job j ON j.job_key = job_id
