SELECT count(*) FILTER (hired) AS total_hired,
       count(*) FILTER (rejected) AS total_rejected,
       count(*) FILTER (withdrawn) AS total_withdrawn,
       trunc(avg(days_to_hire) FILTER (hired))::INT AS avg_days_to_hire,
       trunc(avg(days_to_offer) FILTER (hired))::INT AS avg_days_to_offer,
       avg(avg_performance_rating) FILTER (hired) AS avg_quality_of_hire
FROM fact_applications
