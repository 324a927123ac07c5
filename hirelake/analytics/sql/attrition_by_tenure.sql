SELECT CASE WHEN tenure <= 6 THEN '0-6 months' WHEN tenure <= 12 THEN '7-12 months'
            WHEN tenure <= 24 THEN '13-24 months' ELSE '25+ months' END AS tenure_band,
       count(*) AS terminations,
       {half_up: 100 * count(*); sum(count(*)) OVER (); 10} AS pct_of_terminations,
       count(*) FILTER (termination_reason = 'voluntary_resignation') AS voluntary,
       count(*) FILTER (termination_reason IN ('involuntary_performance', 'involuntary_restructuring')) AS involuntary,
       {half_up: sum(tenure); count(tenure); 10} AS avg_tenure_months
FROM (SELECT *, date_diff('month', start_date, termination_date) AS tenure FROM staff_by_hr_department)
WHERE status = 'terminated' AND termination_reason <> 'unknown'
GROUP BY tenure_band
