SELECT event_id, application_id,
       coalesce(f.maps_to, {trim: from_stage}) AS from_stage,
       coalesce(t.maps_to, {trim: to_stage}) AS to_stage,
       {mixed: event_date} AS event_date,
       event_type,
       if({fold: event_type} = 'rejected' AND coalesce({trim: rejection_reason}, '') IN ('', 'nan', 'None'),
          'REASON_NOT_RECORDED', rejection_reason) AS rejection_reason,
       interviewer_id, notes,
       '' AS dq_date_sequence_flag,
       if({order: t.maps_to} - {order: f.maps_to} > 2, 'STAGE_SKIP_DETECTED', '') AS dq_stage_skip_flag
FROM bronze_stage_events
LEFT JOIN name_aliases f ON f.kind = 'stage' AND f.spelling = {fold: from_stage}
LEFT JOIN name_aliases t ON t.kind = 'stage' AND t.spelling = {fold: to_stage}
