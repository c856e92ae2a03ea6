-- The rule counts as the first run stores them.
SELECT 1 AS run_id, * EXCLUDE (control_point) REPLACE ('dw.' || table_name AS table_name),
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS checked_at
FROM ({{plans/quality/rule_counts}})
