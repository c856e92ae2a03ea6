-- Where each claim stands on 2026-07-01.
SELECT claim_id, last(step_name ORDER BY place) AS current_step, min(occurred_at) AS opened_at,
       max(occurred_at) AS last_at, count(*) AS step_count, count(*) FILTER (step_name = 'Return') AS return_count,
       count(*) FILTER (step_name IN ('Receipt', 'Close')) > 0 AS finished,
       NOT finished AND last_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' AS stalled
FROM ({{plans/process/claim_moves}})
GROUP BY claim_id
