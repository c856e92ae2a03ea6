-- The run of 2026-07-01 as the first one in a new history.
SELECT 1 AS run_id, * EXCLUDE (run_id, rate_change, is_latest) FROM ({{plans/quality/pass_rate_trend}}) WHERE is_latest
