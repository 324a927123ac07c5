WITH ended AS (
    SELECT application_id, maps_to AS stage, CASE
        WHEN hired THEN 'Hired'
        WHEN list_contains(statuses, 'declined') AND NOT list_contains(statuses, 'accepted') THEN 'Offer Declined'
        WHEN withdrawn THEN 'Withdrawn'
        WHEN rejected THEN 'Rejected'
        WHEN status = 'cancelled' THEN 'Role Cancelled'
        ELSE 'In Progress' END AS outcome
    FROM silver_applications
    LEFT JOIN silver_jobs USING (job_id)
    LEFT JOIN (SELECT application_id, list(offer_status) AS statuses FROM silver_offers GROUP BY 1)
        USING (application_id)
    LEFT JOIN name_aliases ON kind = 'stage' AND spelling = {fold: current_stage}
)
SELECT application_id, outcome,
       if(outcome = 'Rejected' AND {order: stage} BETWEEN 1 AND 7,
          'Rejected — ' || replace(stage, 'Panel Interview', 'Panel'),
          nullif(outcome, 'In Progress')) AS terminal_stage
FROM ended
