SELECT employee_id, status, (DATE '2025-07-01' - start_date)::INT AS days_since_start,
       days_since_start >= 365 AS raise_eligible,
       (SELECT max(submitted_date) FROM silver_performance r
        WHERE r.employee_id = e.employee_id AND submitted_date <= DATE '2025-07-01') AS last_review_date,
       (SELECT max(change_date) FROM silver_compensation c
        WHERE c.employee_id = e.employee_id AND change_date <= DATE '2025-07-01') AS last_change_date
FROM silver_employees e
WHERE days_since_start >= 180
