-- The records that each standing rule checks and fails.
SELECT labels.*, count(failed) AS records_checked, count(*) FILTER (rule_id IN failed) AS records_failed
FROM ({{plans/quality/rule_labels}}) AS labels LEFT JOIN ({{plans/quality/row_failures}}) USING (table_name)
GROUP BY ALL
