SELECT DISTINCT * EXCLUDE (dq_date_sequence_flag) FROM silver_stage_events
