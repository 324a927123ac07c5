WITH teams AS (
    SELECT m.employee_id AS manager_id, m.department_canonical, count(*) AS team_size, count(rating) AS rated_reports,
           avg(rating) AS team_rating
    FROM silver_employees r
    JOIN silver_employees m ON m.employee_id = r.manager_id AND m.employee_id <> r.employee_id
    LEFT JOIN (SELECT employee_id, avg(rating) AS rating FROM silver_performance GROUP BY 1) p
        ON p.employee_id = r.employee_id
    WHERE {fold: r.status} = 'active'
    GROUP BY ALL
)
SELECT *, median(team_size) OVER department AS department_median_span,
       avg(team_rating) OVER department AS department_team_rating
FROM teams
WINDOW department AS (PARTITION BY department_canonical)
