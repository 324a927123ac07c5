SELECT 'silver' AS layer, table_name, silver_rows AS row_count, DATE '2025-07-01' AS as_of FROM silver_load_all
UNION ALL SELECT 'gold', table_name, row_count, DATE '2025-07-01' FROM gold_load_all
