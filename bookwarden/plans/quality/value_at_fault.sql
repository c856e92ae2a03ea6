-- The money on the rows that each rule fails.
WITH records AS (
    SELECT *, DATE '2026-07-01' AS today,
           row_number() OVER (PARTITION BY policy_id ORDER BY whole_row) > 1 AS id_is_taken
    FROM policies AS whole_row
), verdicts AS ({{plans/controls/capture_verdicts}}), amounts(measure, amount, failed_rules) AS (
    SELECT 'policies.sum_assured', sum_assured, failed_rules FROM verdicts
    UNION ALL
    SELECT 'policies.monthly_premium', monthly_premium, failed_rules FROM verdicts
    UNION ALL
    SELECT 'claims.claim_amount', claim_amount, if(approval_blocked, 'DQ09', '')
    FROM ({{plans/controls/claim_approval_control}})
    UNION ALL
    SELECT 'premiums.amount', amount, if(premiums.status = 'Paid' AND abs(amount - monthly_premium) > 0.01, 'DQ10', '')
    FROM premiums LEFT JOIN ({{plans/policy_least_rows}}) USING (policy_id)
), measures AS (
    SELECT rule_id, severity,
           CASE rule_id WHEN 'DQ01' THEN 'policies.monthly_premium' WHEN 'DQ09' THEN 'claims.claim_amount'
                        WHEN 'DQ10' THEN 'premiums.amount' ELSE 'policies.sum_assured' END AS measure
    FROM ({{plans/quality/rule_labels}})
), fractions AS (
    SELECT rule_id, severity, measure,
           count(*) FILTER (contains(failed_rules, rule_id)) AS rows_affected,
           coalesce(sum(abs(amount)), 0)::DECIMAL(24,2) AS amount_checked,
           coalesce(sum(abs(amount)) FILTER (contains(failed_rules, rule_id)), 0)::DECIMAL(24,2) AS amount_at_fault,
           100 * amount_at_fault AS num, amount_checked AS den
    FROM measures LEFT JOIN amounts USING (measure)
    GROUP BY rule_id, severity, measure
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(5,2) AS at_fault_pct FROM ({{plans/exact_ratios}})
