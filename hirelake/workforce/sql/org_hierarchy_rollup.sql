WITH RECURSIVE lines AS (
    SELECT employee_id, employee_id AS root_id, []::VARCHAR[] AS managers
    FROM bronze_employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM bronze_employees)
    UNION ALL
    SELECT e.employee_id, root_id, list_append(managers, e.manager_id)
    FROM lines l
    JOIN bronze_employees e ON e.manager_id = l.employee_id
), below AS (
    SELECT employee_id, count(*) AS n FROM (SELECT unnest(managers) AS employee_id FROM lines) GROUP BY employee_id
)
SELECT employee_id, root_id, len(managers)::INT AS depth,
       (SELECT count(*) FROM bronze_employees r WHERE r.manager_id = e.employee_id AND r.employee_id <> r.manager_id)
           AS direct_reports,
       if(root_id IS NULL, NULL, coalesce(n, 0)) AS total_reports, root_id IS NULL AS in_loop
FROM bronze_employees e
LEFT JOIN lines USING (employee_id)
LEFT JOIN below USING (employee_id)
