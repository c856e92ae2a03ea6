-- The rows of each table that fail no rule and whose parent remains as well.
WITH clean_customers AS (
    SELECT record_id AS customer_id FROM ({{plans/quality/row_failures}}) WHERE table_name = 'customers' AND failed = []
), clean_policies AS (
    FROM ({{plans/controls/policy_validity}}) SEMI JOIN clean_customers USING (customer_id)
    WHERE is_kept AND sum_assured IS NOT NULL AND (start_date > DATE '2026-07-01') IS NOT TRUE
)
SELECT 'customers' AS table_name, count(*) AS clean_rows FROM clean_customers
UNION ALL
SELECT 'policies', count(*) FROM clean_policies
UNION ALL
SELECT 'premiums', count(*) FROM premiums JOIN clean_policies USING (policy_id)
WHERE (premiums.status = 'Paid' AND abs(amount - monthly_premium) > 0.01) IS NOT TRUE
UNION ALL
SELECT 'claims', count(*) FROM claims JOIN clean_policies USING (policy_id)
WHERE (claim_amount > sum_assured) IS NOT TRUE
