-- Each policy row with its failed capture rules and outcome.
WITH records AS (
    SELECT *, DATE '2026-07-01' AS today,
           row_number() OVER (PARTITION BY policy_id ORDER BY whole_row) > 1 AS id_is_taken
    FROM policies AS whole_row
)
SELECT policy_id, customer_id, failed_rules, outcome FROM ({{plans/controls/capture_verdicts}})
