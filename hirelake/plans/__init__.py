"""Jobs that write to a warehouse: layer loads, the full refresh, recurring reports and the forecast."""
