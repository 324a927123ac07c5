WITH standing AS (
    SELECT snapshot_date, application_id,
           first(to_stage ORDER BY event_date DESC, event_id DESC) AS stage,
           snapshot_date - max(event_date) AS wait
    FROM silver_stage_events
    JOIN (SELECT DATE '2024-01-07' + 7 * week::INT AS snapshot_date FROM range(78) weeks (week))
        ON event_date <= snapshot_date
    WHERE application_id IS NOT NULL
    GROUP BY snapshot_date, application_id
    HAVING count(*) FILTER (to_stage = 'Hired' OR {fold: event_type} IN ('rejected', 'withdrawn')) = 0
)
SELECT snapshot_date, department, stage, count(*) AS open_applications, median(wait)::DOUBLE AS median_wait_days
FROM standing
LEFT JOIN silver_applications USING (application_id)
LEFT JOIN silver_jobs USING (job_id)
GROUP BY ALL
