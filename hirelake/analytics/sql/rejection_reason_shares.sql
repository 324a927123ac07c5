WITH reasons AS (
    SELECT to_stage AS stage, rejection_reason, rejection_reason <> 'REASON_NOT_RECORDED' AS recorded,
           count(DISTINCT event_id) AS rejections
    FROM silver_stage_events
    WHERE {fold: event_type} = 'rejected'
    GROUP BY ALL
)
SELECT stage, rejection_reason, rejections,
       100 * rejections / sum(if(recorded, rejections, NULL)) OVER (PARTITION BY stage) AS pct_of_recorded,
       (sum(if(recorded, 0, rejections)) OVER (PARTITION BY stage))::BIGINT AS stage_unrecorded
FROM reasons
QUALIFY recorded
