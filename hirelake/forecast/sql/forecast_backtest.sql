WITH firsts AS (
    SELECT (DATE '2024-07-01' + to_months(n::INT))::DATE AS day, n,
           (SELECT count(*) FROM silver_employees
            WHERE start_date < day AND (termination_date IS NULL OR termination_date >= day)) AS staff
    FROM range(13) months (n)
), rates AS (
    SELECT * FROM firsts,
    LATERAL (SELECT count(*) AS hires, greatest(count(DISTINCT date_trunc('month', hired_date)), 1) AS hire_months
             FROM fact_applications
             WHERE hired AND hired_date >= day - INTERVAL 6 MONTH AND hired_date < day),
    LATERAL (SELECT count(*) AS exits, greatest(count(DISTINCT date_trunc('month', termination_date)), 1) AS exit_months
             FROM silver_employees
             WHERE {fold: status} = 'terminated'
               AND termination_date >= day - INTERVAL 6 MONTH AND termination_date < day)
), steps AS (
    SELECT scenario, rates.day AS origin_date, (later.n - rates.n)::INT AS horizon_months, later.day AS target_date,
           rates.staff AS start_headcount, later.staff AS actual_headcount,
           100 * hire_months * exit_months AS unit,
           rates.staff * unit + horizon_months * (hires * hire_pct * exit_months - exits * exit_pct * hire_months)
               AS closing
    FROM rates
    JOIN firsts later ON later.n - rates.n BETWEEN 1 AND 7,
    (VALUES ('Base case', 100, 100), ('Optimistic', 120, 90), ('Pessimistic', 85, 120)) s (scenario, hire_pct, exit_pct)
)
SELECT scenario, origin_date, horizon_months, target_date, start_headcount,
       {half_even: closing; unit; 1}::BIGINT AS projected_headcount,
       actual_headcount,
       projected_headcount - actual_headcount AS forecast_error,
       100 * forecast_error / nullif(actual_headcount, 0) AS error_pct
FROM steps
