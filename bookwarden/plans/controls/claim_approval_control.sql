-- Each claim against its policy's cover.
SELECT claim_id, policy_id, claim_amount, decision, sum_assured,
       (claim_amount > sum_assured) IS TRUE AS approval_blocked,
       if(approval_blocked, claim_amount - sum_assured, NULL) AS excess_amount
FROM claims LEFT JOIN ({{plans/policy_least_rows}}) USING (policy_id)
