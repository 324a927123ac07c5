WITH journeys AS (
    SELECT application_id, {fold: department} AS team, {fold: job_level} AS level,
           count(*) FILTER (dq_stage_skip_flag <> '') > 0 AS has_stage_skip,
           max({order: to_stage}) AS furthest_stage, list({order: to_stage}) AS logged
    FROM silver_applications
    LEFT JOIN silver_jobs USING (job_id)
    LEFT JOIN silver_stage_events USING (application_id)
    GROUP BY 1, 2, 3
)
SELECT application_id, has_stage_skip, furthest_stage,
       len(list_filter(
           [1, 2, 3, 6, 8, 9,
            if(level IN ('ic1', 'ic2', 'ic3') AND team IN ('technology', 'data and analytics', 'product'), 4, NULL),
            if(level = 'ic3' AND team IN ('technology', 'data and analytics'), 5, NULL),
            if(level IN ('ic3', 'manager', 'senior_manager', 'director', 'vp'), 7, NULL)],
           lambda step: step < furthest_stage AND NOT list_contains(logged, step)))::INT AS missing_stages
FROM journeys
