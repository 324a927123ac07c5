WITH profiles AS (
    SELECT 'silver_jobs' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_jobs
    UNION ALL BY NAME
    SELECT 'silver_candidates' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_candidates
    UNION ALL BY NAME
    SELECT 'silver_applications' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_applications
    UNION ALL BY NAME
    SELECT 'silver_stage_events' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_stage_events
    UNION ALL BY NAME
    SELECT 'silver_offers' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_offers
    UNION ALL BY NAME
    SELECT 'silver_employees' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_employees
    UNION ALL BY NAME
    SELECT 'silver_performance' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_performance
    UNION ALL BY NAME
    SELECT 'silver_compensation' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_compensation
    UNION ALL BY NAME
    SELECT 'silver_headcount_plan' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM silver_headcount_plan
)
SELECT table_name, column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE n)
