-- The lapsed share of each product's policy rows.
WITH fractions AS (
    SELECT product, count(*) AS total_policies, count(*) FILTER (status = 'Lapsed') AS lapsed_policies,
           100 * lapsed_policies AS num, total_policies AS den
    FROM policies
    GROUP BY product
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(5,2) AS lapse_rate_pct FROM ({{plans/exact_ratios}})
