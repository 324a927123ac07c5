SELECT finance_department AS department, quarter, headcount_total_approved, headcount_actual
FROM fact_headcount
WHERE {fold: quarter} IN ('q3_2025', 'q4_2025')
