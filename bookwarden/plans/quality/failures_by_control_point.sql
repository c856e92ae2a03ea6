-- Rule failures and failing rows by control point, dimension and severity, with all subtotals.
WITH hits AS (
    SELECT row_no, unnest(failed) AS rule_id
    FROM (SELECT row_number() OVER () AS row_no, failed FROM ({{plans/quality/row_failures}}))
)
SELECT coalesce(labels.control_point, 'ALL') AS control_point, coalesce(labels.dimension, 'ALL') AS dimension,
       coalesce(labels.severity, 'ALL') AS severity,
       count(DISTINCT rule_id) AS rule_count, count(row_no) AS rule_failures, count(DISTINCT row_no) AS rows_failed
FROM ({{plans/quality/rule_labels}}) AS labels LEFT JOIN hits USING (rule_id)
GROUP BY CUBE (labels.control_point, labels.dimension, labels.severity)
