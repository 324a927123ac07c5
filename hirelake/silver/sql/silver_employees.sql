WITH judged AS (
    SELECT *,
           coalesce({fold: location_city} IN ('remote', 'remote - europe', 'remote-europe'), false) AS is_remote,
           {money: salary_amount} AS entered,
           CASE WHEN {fold: salary_type} = 'monthly' THEN 'MONTHLY_CONVERTED'
                WHEN {fold: salary_type} = 'annual' AND {fold: employment_type} = 'full_time' AND entered < 10000
                    THEN 'PROBABLE_MONTHLY_CONVERTED'
                ELSE '' END AS salary_dq_flag
    FROM bronze_employees
)
SELECT employee_id, first_name, last_name, {fold: email} AS email, department,
       coalesce(canonical_name, {trim: department}) AS department_canonical,
       sub_department, job_title, job_level, employment_type,
       {iso: hire_date} AS hire_date, {iso: start_date} AS start_date, {iso: termination_date} AS termination_date,
       manager_id,
       if(is_remote, NULL, {trim: location_city}) AS location_city,
       if(NOT is_remote AND coalesce({trim: location_country}, '') IN ('', 'nan', 'None'),
          coalesce(maps_to, 'LOCATION_UNKNOWN'), {trim: location_country}) AS location_country,
       is_remote,
       (entered * if(salary_dq_flag = '', 1, 12))::DECIMAL(15, 2) AS salary_amount,
       salary_dq_flag, 'annual' AS salary_type, salary_currency, gender, nationality, status,
       if({fold: status} = 'terminated', coalesce(termination_reason, 'unknown'), termination_reason)
           AS termination_reason,
       ats_candidate_id,
       coalesce({iso: start_date} < DATE '2024-01-01' AND ats_candidate_id IS NULL, false) AS pre_ats
FROM judged
LEFT JOIN departments ON {fold: hris_name} = {fold: department}
LEFT JOIN name_aliases ON kind = 'city' AND spelling = {fold: location_city}
