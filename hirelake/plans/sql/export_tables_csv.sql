SELECT * FROM bronze_stage_events
