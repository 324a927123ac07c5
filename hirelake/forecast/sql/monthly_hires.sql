SELECT strftime(hired_date, '%Y-%m') AS month, department, count(*) AS hires
FROM fact_applications
WHERE hired_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY ALL
