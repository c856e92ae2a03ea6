-- The results of the rules in the table custom_rules.
WITH failures AS (
    SELECT rule_id, times, if(check_kind = 'range', try_cast(cell AS DECIMAL(14,2)), length(cell)) AS size,
           CASE check_kind
               WHEN 'filled' THEN if(cell IS NULL, times, 0)
               WHEN 'unique' THEN greatest(times - 1, 0)
               WHEN 'listed' THEN if(cell IS NULL OR list_contains(allowed_values, cell), 0, times)
               ELSE if(size < low_bound OR size > high_bound, times, 0)
           END AS failing
    FROM custom_rules JOIN ({{plans/book_values}}) USING (table_name, column_name)
    WHERE check_kind IN ('filled', 'unique')
       OR check_kind = 'range' AND column_type LIKE 'DECIMAL%'
       OR check_kind IN ('length', 'listed') AND column_type = 'VARCHAR'
)
SELECT rule_id, severity, sum(times)::BIGINT AS records_checked, sum(failing)::BIGINT AS records_failed,
       CASE WHEN sum(failing) = 0 THEN 'PASS' WHEN sum(failing) > 0 THEN 'FAIL' ELSE 'INVALID' END AS result
FROM custom_rules LEFT JOIN failures USING (rule_id)
GROUP BY ALL
