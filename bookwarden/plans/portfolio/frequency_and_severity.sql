-- Claim frequency and severity by product, smoker status and age band.
WITH segments AS (
    SELECT product, smoker_status,
           if(year(date_of_birth) BETWEEN 1936 AND 2008, (2026 - year(date_of_birth)) // 10 * 10, NULL)::INT
               AS age_band,
           count(DISTINCT policy_id) AS policy_count, count(claim_amount) AS claim_count,
           list(claim_amount ORDER BY claim_amount NULLS LAST) AS amounts
    FROM ({{plans/policy_least_rows}})
    LEFT JOIN ({{plans/customer_least_rows}}) USING (customer_id)
    LEFT JOIN (FROM claims WHERE decision = 'Approved') USING (policy_id)
    GROUP BY ALL
), fractions AS (
    SELECT *, 'frequency' AS kind, 1000 * claim_count AS num, policy_count AS den FROM segments
    UNION ALL
    SELECT *, 'mean', list_sum(amounts), claim_count FROM segments
)
SELECT * EXCLUDE (amounts, kind, ratio),
       (max(ratio) FILTER (kind = 'frequency'))::DECIMAL(18,2) AS claims_per_1000,
       (max(ratio) FILTER (kind = 'mean'))::DECIMAL(14,2) AS mean_claim,
       max(amounts[(50 * claim_count + 99) // 100]) AS median_claim,
       max(amounts[(95 * claim_count + 99) // 100]) AS p95_claim
FROM ({{plans/exact_ratios}})
GROUP BY ALL
