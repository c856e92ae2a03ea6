-- From the headline totals to the totals by product.
WITH by_product AS ({{plans/metrics/loss_ratio}}), amounts AS (
    SELECT 'earned_premium' AS measure, policy_id, amount FROM premiums WHERE status = 'Paid'
    UNION ALL SELECT 'claims_paid', policy_id, claim_amount FROM claims WHERE decision = 'Approved'
    UNION ALL SELECT unnest(['earned_premium', 'claims_paid']), NULL, 0
), listings AS (
    SELECT policy_id, count(*) AS copies,
           count(*) FILTER ((product IN (SELECT product FROM by_product)) IS NOT TRUE) AS unreported
    FROM policies
    GROUP BY ALL
)
SELECT measure, sum(amount)::DECIMAL(24,2) AS headline_total,
       (sum(amount) FILTER (copies IS NULL))::DECIMAL(24,2) AS orphan_amount,
       coalesce(sum(amount * (copies - 1)), 0)::DECIMAL(24,2) AS duplicate_amount,
       coalesce(sum(amount * unreported) FILTER (measure = 'claims_paid'), 0)::DECIMAL(24,2) AS dropped_amount,
       (SELECT coalesce(sum(if(measure = 'claims_paid', claims_paid, earned_premium)), 0)::DECIMAL(24,2)
        FROM by_product) AS product_total
FROM amounts LEFT JOIN listings USING (policy_id)
GROUP BY measure
