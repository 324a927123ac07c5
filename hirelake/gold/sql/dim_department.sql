SELECT row_number() OVER (ORDER BY lower(canonical_name)) AS department_key, canonical_name, hris_name, finance_name
FROM departments
