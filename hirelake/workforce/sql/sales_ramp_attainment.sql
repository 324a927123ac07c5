WITH sales_staff AS (
    SELECT e.job_title, {fold: e.status} AS status,
           if({money: ramp_target_days} >= 0, {money: ramp_target_days}, NULL) AS target,
           if({money: ramp_actual_days} >= 0, {money: ramp_actual_days}, NULL) AS actual
    FROM silver_employees e
    JOIN bronze_employees USING (employee_id)
    WHERE department_canonical = 'Commercial'
)
SELECT job_title, count(*) AS sellers, count(actual) AS ramped, count(*) FILTER (actual <= target) AS on_time,
       count(*) FILTER (actual IS NULL AND status = 'terminated') AS left_without_ramp,
       100 * on_time / nullif(ramped, 0) AS on_time_pct,
       avg(target) FILTER (actual IS NOT NULL) AS avg_target_days,
       avg(actual) AS avg_actual_days,
       median((actual - target)::DOUBLE) AS median_days_late
FROM sales_staff
WHERE target IS NOT NULL
GROUP BY job_title
