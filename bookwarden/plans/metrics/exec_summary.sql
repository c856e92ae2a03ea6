-- The five headline figures.
WITH fractions AS (
    SELECT 'lapses' AS kind, 100 * count(*) FILTER (status = 'Lapsed') AS num, count(*) AS den FROM policies
    UNION ALL
    SELECT 'losses', 100 * sum(claim_amount) FILTER (decision = 'Approved'), sum(amount) FILTER (status = 'Paid')
    FROM (FROM claims UNION ALL BY NAME FROM premiums)
), ratios AS ({{plans/exact_ratios}})
SELECT count(*) AS inforce_policies,
       sum(sum_assured)::DECIMAL(24,2) AS total_exposure,
       (SELECT sum(annualised_premium_income) FROM ({{plans/metrics/annualised_premium}}))::DECIMAL(24,2)
           AS annual_premium_income,
       (SELECT ratio FROM ratios WHERE kind = 'lapses')::DECIMAL(5,2) AS overall_lapse_rate_pct,
       (SELECT ratio FROM ratios WHERE kind = 'losses')::DECIMAL(18,2) AS overall_loss_ratio_pct
FROM policies
WHERE status = 'In-Force'
