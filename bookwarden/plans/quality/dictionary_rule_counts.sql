-- The checks of the data dictionary's keys, links and value lists.
WITH checks(table_name, column_name, check_kind, allowed) AS (VALUES
    ('customers', 'customer_id', 'unique', NULL),
    ('premiums', 'payment_id', 'unique', NULL),
    ('claims', 'claim_id', 'unique', NULL),
    ('premiums', 'policy_id', 'reference', NULL),
    ('claims', 'policy_id', 'reference', NULL),
    ('customers', 'gender', 'listed', ['M', 'F']),
    ('customers', 'smoker_status', 'listed', ['Smoker', 'Non-Smoker']),
    ('policies', 'product', 'listed',
     ['Life Cover', 'Funeral Cover', 'Disability Cover', 'Critical Illness', 'Credit Life']),
    ('policies', 'status', 'listed', ['In-Force', 'Lapsed', 'Cancelled', 'Claimed']),
    ('policies', 'payment_frequency', 'listed', ['Monthly', 'Annual']),
    ('premiums', 'status', 'listed', ['Paid', 'Missed']),
    ('claims', 'claim_type', 'listed', ['Death', 'Disability', 'Critical Illness', 'Retrenchment']),
    ('claims', 'decision', 'listed', ['Approved', 'Repudiated', 'Pending'])
), failures AS (
    SELECT *, CASE check_kind WHEN 'unique' THEN greatest(times - 1, 0)
                              WHEN 'listed' THEN if(cell NOT IN allowed, times, 0)
                              ELSE if(cell IN (SELECT policy_id FROM policies), 0, times) END AS failing
    FROM checks JOIN ({{plans/book_values}}) USING (table_name, column_name)
)
SELECT table_name, column_name, check_kind, sum(times)::BIGINT AS records_checked,
       sum(failing)::BIGINT AS records_failed, if(sum(failing) > 0, 'FAIL', 'PASS') AS result
FROM failures
GROUP BY ALL
