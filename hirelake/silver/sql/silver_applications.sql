SELECT application_id, candidate_id, job_id, coalesce(maps_to, 'Other') AS source, source_subtype,
       {mixed: application_date} AS application_date,
       {mixed: current_stage_date} AS current_stage_date,
       current_stage, {yes: hired} AS hired, {yes: rejected} AS rejected, {yes: withdrawn} AS withdrawn
FROM bronze_applications
LEFT JOIN name_aliases ON kind = 'source' AND spelling = {fold: source}
