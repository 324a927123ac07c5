SELECT * FROM fact_applications WHERE hired AND days_to_hire BETWEEN 1 AND 364
