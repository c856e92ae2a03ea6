-- The scorecard of the earlier load on its own day, and that of the current one.
SELECT 1 AS run_id, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS checked_at, *
FROM (WITH {{plans/prior_tables}} FROM ({{plans/quality/scorecard on 2026-04-01}}))
UNION ALL
SELECT 2, TIMESTAMPTZ '2026-07-01 00:00:00+00', * FROM ({{plans/quality/scorecard}})
