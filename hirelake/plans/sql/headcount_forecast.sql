WITH steps AS (
    SELECT scenario, (DATE '2025-05-01' + to_months(k::INT))::DATE AS month_date,
           100 * hire_months * exit_months AS unit,
           hires * hire_pct * exit_months AS joining,
           exits * exit_pct * hire_months AS leaving,
           staff * unit + k * (joining - leaving) AS closing
    FROM company_rates,
         (VALUES ('Base case', 100, 100), ('Optimistic', 120, 90), ('Pessimistic', 85, 120))
             s (scenario, hire_pct, exit_pct),
         range(1, 8) m (k)
)
SELECT scenario, month_date, strftime(month_date, '%b %Y') AS month_label,
       {half_even: closing - joining + leaving; unit; 1}::BIGINT AS opening_headcount,
       {half_even: joining; unit; 10} AS projected_hires,
       {half_even: leaving; unit; 10} AS projected_attrition,
       {half_even: closing; unit; 1}::BIGINT AS closing_headcount,
       {half_even: 500 * unit - closing; unit; 1}::BIGINT AS gap_to_target,
       {half_even: closing; 5 * unit; 10} AS pct_of_target
FROM steps
