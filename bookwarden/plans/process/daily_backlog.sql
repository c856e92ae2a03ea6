-- The claims opened, finished and open on each day.
WITH spans AS (
    SELECT claim_id, make_timestamp(epoch_us(min(occurred_at)))::DATE AS opened_on,
           make_timestamp(epoch_us(min(occurred_at) FILTER (step_name IN ('Receipt', 'Close'))))::DATE AS finished_on
    FROM claim_steps
    WHERE claim_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS report_day
)
SELECT report_day, count(*) FILTER (opened_on = report_day) AS opened,
       count(*) FILTER (finished_on = report_day) AS finished,
       count(claim_id) FILTER ((finished_on <= report_day) IS NOT TRUE) AS open_claims,
       coalesce(sum(claim_amount) FILTER ((finished_on <= report_day) IS NOT TRUE), 0)::DECIMAL(24,2) AS open_amount
FROM days
LEFT JOIN spans ON opened_on <= report_day
LEFT JOIN (SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY ALL NULLS LAST) USING (claim_id)
GROUP BY ALL
