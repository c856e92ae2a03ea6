-- The failing rows of each rule and id in the two loads, and what became of the id.
WITH failures AS (
    SELECT 'prior' AS book, record_id, unnest(failed) AS rule_id
    FROM (WITH {{plans/prior_tables}} FROM ({{plans/quality/row_failures on 2026-04-01}}))
    UNION ALL
    SELECT 'current', record_id, unnest(failed) FROM ({{plans/quality/row_failures}})
), counted AS (
    SELECT rule_id, record_id, count(*) FILTER (book = 'prior') AS prior_failures,
           count(*) FILTER (book = 'current') AS current_failures
    FROM failures
    GROUP BY ALL
), present AS (
    SELECT DISTINCT table_name AS found_in, record_id AS found_id FROM ({{plans/quality/row_failures}})
)
SELECT rule_id, record_id, severity, prior_failures, current_failures,
       CASE WHEN prior_failures = 0 THEN 'new' WHEN current_failures > 0 THEN 'open'
            WHEN found_in IS NULL THEN 'removed' ELSE 'cleared' END AS state,
       state = 'open' AND severity <> 'Medium' AS overdue
FROM counted JOIN ({{plans/quality/rule_labels}}) USING (rule_id)
LEFT JOIN present ON found_in = table_name AND found_id IS NOT DISTINCT FROM record_id
