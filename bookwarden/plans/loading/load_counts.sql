-- The rows read, loaded and quarantined.
SELECT table_name, raw.rows AS rows_read, loaded.rows AS rows_loaded, raw.rows - loaded.rows AS rows_quarantined
FROM ({{plans/loading/row_counts}}) AS raw
JOIN (WITH {{plans/loading/loaded_tables}} FROM ({{plans/loading/row_counts}})) AS loaded USING (table_name)
