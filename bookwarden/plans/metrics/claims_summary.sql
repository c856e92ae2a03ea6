-- Number, mean and total of claims by type and decision.
WITH fractions AS (
    SELECT claim_type, decision, count(*) AS claim_count, sum(claim_amount) AS total,
           sum(claim_amount) AS num, count(claim_amount) AS den
    FROM claims
    GROUP BY ALL
)
SELECT * EXCLUDE (ratio, total), ratio::DECIMAL(18,6) AS avg_claim_amount, total::DECIMAL(24,2) AS total_claim_amount
FROM ({{plans/exact_ratios}})
