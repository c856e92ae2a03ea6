-- The rule counts with pass rates, worst first.
WITH fractions AS (
    SELECT *, 100 * (records_checked - records_failed) AS num, records_checked AS den
    FROM ({{plans/quality/rule_counts}})
)
SELECT (row_number() OVER worst_first)::INT AS list_position, * EXCLUDE (table_name, control_point, ratio),
       ratio::DECIMAL(5,2) AS pass_rate_pct, if(records_failed > 0, 'FAIL', 'PASS') AS result
FROM ({{plans/exact_ratios}})
WINDOW worst_first AS (ORDER BY list_position(['Critical', 'High', 'Medium'], severity), -records_failed, rule_id)
