WITH judged AS (
    SELECT employee_id, {money: b.salary_amount} AS entered_amount, CASE
        WHEN entered_amount IS NULL THEN 'SALARY_REVIEW_NEEDED'
        WHEN {fold: b.salary_type} = 'monthly' THEN 'MONTHLY_CONVERTED'
        WHEN {fold: b.salary_type} = 'annual' AND {fold: b.employment_type} = 'full_time' AND entered_amount < 15000
            THEN if(entered_amount * 12 BETWEEN band_min AND band_max, 'PROBABLE_MONTHLY_ENTRY', 'SALARY_REVIEW_NEEDED')
        ELSE '' END AS salary_flag
    FROM bronze_employees b
    JOIN silver_employees s USING (employee_id)
    LEFT JOIN salary_bands p
        ON {fold: country} = {fold: s.location_country} AND {fold: p.job_level} = {fold: s.job_level}
)
SELECT employee_id, entered_amount,
       (entered_amount * if(salary_flag LIKE '%MONTHLY%', 12, 1))::DECIMAL(15, 2) AS annual_amount, salary_flag
FROM judged
