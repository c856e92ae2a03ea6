-- The rows and the money that validation keeps and leaves out.
WITH validity AS ({{plans/controls/policy_validity}}), kept AS (FROM validity WHERE is_kept), disposed AS (
    SELECT 'customers' AS table_name, 'kept' AS disposition, NULL AS amount FROM customers
    UNION ALL
    SELECT 'policies', if(is_kept, 'kept', 'failed_rule'), sum_assured FROM validity
    UNION ALL
    SELECT 'premiums', if(is_kept, 'kept', 'no_valid_policy'), amount FROM premiums LEFT JOIN kept USING (policy_id)
    UNION ALL
    SELECT 'claims', if(is_kept, if(claim_amount > sum_assured, 'failed_rule', 'kept'), 'no_valid_policy'), claim_amount
    FROM claims LEFT JOIN kept USING (policy_id)
)
SELECT table_name, disposition, count(*) AS row_count, sum(amount)::DECIMAL(24,2) AS total_amount
FROM disposed
GROUP BY ALL
