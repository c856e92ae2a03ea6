-- The loss ratio by every subset of product, channel, province and smoker status.
WITH fractions AS (
    SELECT grouping(product, channel, province, smoker_status)::INT AS rolled_up,
           product, channel, province, smoker_status, count(*) AS policy_count,
           sum(earned)::DECIMAL(24,2) AS earned_premium, sum(settled)::DECIMAL(24,2) AS claims_paid,
           100 * sum(settled) AS num, sum(earned) AS den
    FROM (SELECT policy_id, earned_premium AS earned, claims_paid AS settled FROM ({{plans/portfolio/policy_ledger}}))
    JOIN ({{plans/policy_least_rows}}) USING (policy_id)
    LEFT JOIN ({{plans/customer_least_rows}}) USING (customer_id)
    GROUP BY CUBE (product, channel, province, smoker_status)
    HAVING policy_count > 0
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(18,2) AS loss_ratio_pct FROM ({{plans/exact_ratios}})
