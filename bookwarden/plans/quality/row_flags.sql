-- The records that fail a rule.
SELECT table_name, record_id, array_to_string(failed, ',') AS failed_rules,
       CASE WHEN list_has_any(failed, ['DQ03', 'DQ06', 'DQ07', 'DQ09']) THEN 'Critical'
            WHEN list_has_any(failed, ['DQ01', 'DQ04', 'DQ05']) THEN 'High'
            ELSE 'Medium' END AS worst_severity
FROM ({{plans/quality/row_failures}})
WHERE len(failed) > 0
