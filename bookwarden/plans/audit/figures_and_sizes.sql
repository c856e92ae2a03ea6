-- The figures of the six views and the row counts of the four tables.
FROM ({{plans/metrics/view_figures}})
UNION ALL
SELECT table_name, NULL, NULL, 'row_count', "rows"::DECIMAL(30,6) FROM ({{plans/loading/row_counts}})
