SELECT *, (SELECT count(*) FROM silver_applications WHERE application_date = calendar_date) AS applications
FROM dim_date
