-- The loss ratio by product and quarter.
WITH fractions AS (
    SELECT product, date_trunc('quarter', dated)::DATE AS quarter_start,
           sum(earned)::DECIMAL(24,2) AS earned_premium, sum(settled)::DECIMAL(24,2) AS claims_paid,
           100 * sum(settled) AS num, sum(earned) AS den
    FROM ({{plans/product_cash_flows}})
    GROUP BY ALL
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(18,2) AS loss_ratio_pct FROM ({{plans/exact_ratios}})
