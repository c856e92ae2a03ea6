-- Incurred claims over earned premium by product.
WITH fractions AS (
    SELECT * REPLACE (coalesce(claims_paid, 0) AS claims_paid),
           100 * coalesce(claims_paid, 0) AS num, earned_premium AS den
    FROM ({{plans/metrics/earned_premium}}) LEFT JOIN ({{plans/metrics/incurred_claims}}) USING (product)
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(18,2) AS loss_ratio_pct FROM ({{plans/exact_ratios}})
