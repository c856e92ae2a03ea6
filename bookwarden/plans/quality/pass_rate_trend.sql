-- Five quarterly runs of the rules, with each rule's pass rate and its change.
WITH runs AS (
    SELECT *, (DATE '2025-04-01' + to_months(3 * run_id))::DATE AS run_date
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS run_id FROM ({{plans/quality/rule_labels}}))
), fractions AS (
    SELECT run_id, run_date, rule_id, count(failed) AS records_checked,
           count(failed) FILTER (
               CASE rule_id WHEN 'DQ04' THEN dated > run_date
                            WHEN 'DQ05' THEN (year(run_date) - year(dated) BETWEEN 18 AND 90) IS NOT TRUE
                            ELSE rule_id IN failed END
           ) AS records_failed,
           100 * (records_checked - records_failed) AS num, records_checked AS den
    FROM runs
    LEFT JOIN ({{plans/quality/row_failures}}) AS book
        ON book.table_name = runs.table_name
        AND (book.table_name IN ('customers', 'policies') OR dated IS NULL OR dated < run_date)
    GROUP BY run_id, run_date, rule_id
), rates AS (
    SELECT * EXCLUDE (ratio), ratio::DECIMAL(5,2) AS pass_rate_pct FROM ({{plans/exact_ratios}})
)
SELECT *, (pass_rate_pct - lag(pass_rate_pct) OVER (PARTITION BY rule_id ORDER BY run_id))::DECIMAL(5,2) AS rate_change,
       run_id = 5 AS is_latest
FROM rates
