-- The ids that refer to no parent, with the parent id that differs only in ASCII case and surrounding spaces.
WITH children AS (
    SELECT 'policies' AS table_name, 'customers' AS parent, customer_id AS id, sum_assured AS amount FROM policies
    UNION ALL SELECT 'premiums', 'policies', policy_id, amount FROM premiums
    UNION ALL SELECT 'claims', 'policies', policy_id, claim_amount FROM claims
), parents AS (
    SELECT 'customers' AS parent, customer_id AS id FROM customers UNION SELECT 'policies', policy_id FROM policies
), spellings AS (
    SELECT *, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
    FROM (FROM parents UNION SELECT parent, id FROM children)
), likely AS (
    SELECT parent, spelling, min(id) AS likely_id FROM parents JOIN spellings USING (parent, id) GROUP BY ALL
)
SELECT table_name, id AS missing_id, count(*) AS row_count, sum(amount)::DECIMAL(24,2) AS total_amount, likely_id
FROM children
ANTI JOIN parents USING (parent, id)
LEFT JOIN spellings USING (parent, id)
LEFT JOIN likely USING (parent, spelling)
GROUP BY ALL
