-- Rows, rule failures and headline figures of the loaded book.
WITH {{plans/loading/loaded_tables}}, counts AS ({{plans/quality/rule_counts}})
SELECT (SELECT sum("rows") FROM ({{plans/loading/row_counts}}))::BIGINT AS rows_loaded,
       (SELECT count(*) FROM counts WHERE records_failed > 0) AS rules_failed,
       (SELECT sum(records_failed) FROM counts)::BIGINT AS rule_failures,
       *
FROM ({{plans/metrics/exec_summary}})
