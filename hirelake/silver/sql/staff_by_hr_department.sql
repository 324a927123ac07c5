SELECT e.* REPLACE (coalesce(hris_name, {trim: department}) AS department,
                    {fold: status} AS status,
                    {fold: termination_reason} AS termination_reason),
       finance_name
FROM silver_employees e
LEFT JOIN departments ON {fold: hris_name} = {fold: department}
