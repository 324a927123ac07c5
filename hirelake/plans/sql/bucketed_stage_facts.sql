SELECT * FROM fact_stage_events
