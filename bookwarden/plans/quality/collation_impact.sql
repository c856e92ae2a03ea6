-- The rule counts under exact comparison, and with all text folded to lower ASCII case without trailing spaces.
WITH spellings AS (
    SELECT DISTINCT cell,
           translate(rtrim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM ({{plans/book_cells}})
), folded_customers AS (
    SELECT (SELECT folded FROM spellings WHERE cell = customer_id) AS holder,
           (SELECT folded FROM spellings WHERE cell = province) AS home
    FROM customers
), folded_policies AS (
    SELECT (SELECT folded FROM spellings WHERE cell = policy_id) AS id,
           (SELECT folded FROM spellings WHERE cell = customer_id) AS holder,
           (SELECT folded FROM spellings WHERE cell = product) AS folded_product,
           (SELECT folded FROM spellings WHERE cell = channel) AS folded_channel,
           (SELECT folded FROM spellings WHERE cell = status) AS folded_status,
           start_date, sum_assured, monthly_premium
    FROM policies
), policy_by_spelling AS (
    SELECT cell AS policy_id, sum_assured, monthly_premium
    FROM (SELECT DISTINCT ON (id) * FROM folded_policies ORDER BY ALL NULLS LAST) JOIN spellings ON folded = id
), text_rules(rule_id, failures) AS (
    SELECT 'DQ06', count(*) - count(DISTINCT [id]) FROM folded_policies
    UNION ALL
    SELECT 'DQ07', count(*) FROM folded_policies ANTI JOIN folded_customers USING (holder)
    UNION ALL
    SELECT 'DQ08', count(*) FROM folded_customers
    WHERE home NOT IN (SELECT lower(province_name) FROM ({{plans/valid_provinces}}))
    UNION ALL
    SELECT 'DQ09', count(*) FROM claims JOIN policy_by_spelling USING (policy_id) WHERE claim_amount > sum_assured
    UNION ALL
    SELECT 'DQ10', count(*) FROM premiums JOIN policy_by_spelling USING (policy_id) JOIN spellings ON cell = status
    WHERE folded = 'paid' AND abs(amount - monthly_premium) > 0.01
)
SELECT rule_id, records_checked, records_failed AS failed_exact, coalesce(failures, records_failed) AS failed_folded,
       failed_folded - failed_exact AS failed_change
FROM ({{plans/quality/rule_counts}}) LEFT JOIN text_rules USING (rule_id)
