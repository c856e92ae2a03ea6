-- The capture rules' counts for each day of capture.
WITH records AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(captured_at))::DATE AS today, false AS id_is_taken
    FROM policy_submissions
), checked AS (
    SELECT *, unnest(['DQ01', 'DQ02', 'DQ03', 'DQ04', 'DQ05', 'DQ07', 'DQ08']) AS rule_id
    FROM ({{plans/controls/capture_verdicts}})
), fractions AS (
    SELECT today AS capture_day, rule_id, count(*) AS records_checked,
           count(*) FILTER (contains(failed_rules, rule_id)) AS records_failed,
           100 * (records_checked - records_failed) AS num, records_checked AS den
    FROM checked
    GROUP BY today, rule_id
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(5,2) AS pass_rate_pct, if(records_failed > 0, 'FAIL', 'PASS') AS result
FROM ({{plans/exact_ratios}})
