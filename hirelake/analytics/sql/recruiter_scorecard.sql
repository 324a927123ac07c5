SELECT recruiter_id, count(*) AS total_hires, count(DISTINCT department) AS departments_covered,
       {half_up: sum(days_to_hire); count(*); 1}::INT AS avg_days_to_hire,
       min(days_to_hire) AS min_days, max(days_to_hire) AS max_days,
       round(stddev_samp(days_to_hire) + 1e-11)::INT AS stdev_days,
       round(avg(avg_performance_rating)::DECIMAL(30, 9), 2)::DOUBLE AS avg_quality_of_hire,
       {half_up: 100 * count(*); sum(count(*)) OVER (); 10} AS pct_of_total_hires
FROM valid_hires
WHERE recruiter_id IS NOT NULL
GROUP BY recruiter_id
HAVING total_hires >= 5
