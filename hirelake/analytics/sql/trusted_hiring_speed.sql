WITH doubtful AS (
    SELECT application_id FROM chronology_errors
    UNION
    SELECT application_id FROM resolve_ambiguous_dates WHERE resolution = 'DATE_AMBIGUOUS'
), hires AS (
    SELECT department, source_name, if(d.application_id IS NULL, days_to_hire, NULL) AS trusted_days
    FROM valid_hires h
    LEFT JOIN doubtful d ON d.application_id = h.application_id
)
SELECT department, source_name, count(trusted_days) AS trusted_hires, count(*) - trusted_hires AS excluded_hires,
       avg(trusted_days) AS avg_days, quantile_cont(trusted_days, 0.5) AS median_days,
       quantile_cont(trusted_days, 0.9) AS p90_days
FROM hires
GROUP BY department, source_name
