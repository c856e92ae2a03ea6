-- Paid premiums by product, once for each row of their policy.
SELECT product, sum(amount)::DECIMAL(24,2) AS earned_premium
FROM (FROM premiums WHERE status = 'Paid') JOIN policies USING (policy_id)
GROUP BY ALL
