-- Where each claim ends, and why.
WITH routed AS (
    SELECT claims.*,
           CASE WHEN policy.policy_id IS NULL THEN ['returned', 'no_policy']
                WHEN (monthly_premium > 0 AND customer_id IN (SELECT customer_id FROM customers)) IS NOT TRUE
                    THEN ['returned', 'invalid_policy']
                WHEN (status IN ('In-Force', 'Claimed')) IS NOT TRUE THEN ['returned', 'inactive_policy']
                WHEN claim_amount > sum_assured THEN ['rejected', 'over_cover']
                WHEN decision = 'Repudiated' THEN ['rejected', 'repudiated']
                WHEN decision IS DISTINCT FROM 'Approved' THEN ['pending', 'undecided']
                WHEN claims.policy_id IN (
                    SELECT policy_id FROM ({{plans/controls/reconciled_payments}}) WHERE outcome = 'mismatched'
                ) THEN ['held', 'premium_mismatch']
                ELSE ['payable', NULL] END AS ending
    FROM claims LEFT JOIN ({{plans/policy_least_rows}}) AS policy ON policy.policy_id = claims.policy_id
)
SELECT claim_id, policy_id, claim_amount, ending[1] AS route, ending[2] AS reason FROM routed
