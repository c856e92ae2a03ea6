-- Approved claims by product, once for each row of their policy.
SELECT product, sum(claim_amount)::DECIMAL(24,2) AS claims_paid
FROM (FROM claims WHERE decision = 'Approved') JOIN policies USING (policy_id)
GROUP BY ALL
