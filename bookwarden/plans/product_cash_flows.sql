-- The paid premiums and approved claims that have an amount and a policy, with the product of its least row.
SELECT product, flows.*
FROM (
    SELECT policy_id, payment_date AS dated, amount AS earned, 0 AS settled FROM premiums WHERE status = 'Paid'
    UNION ALL SELECT policy_id, claim_date, 0, claim_amount FROM claims WHERE decision = 'Approved'
) AS flows
JOIN ({{plans/policy_least_rows}}) USING (policy_id)
WHERE earned + settled IS NOT NULL
