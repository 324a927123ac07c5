SELECT candidate_id AS candidate_key, first_name, last_name, concat(first_name, ' ', last_name) AS full_name,
       location_city, location_country, current_company, current_title, created_date, dq_duplicate_flag
FROM silver_candidates
