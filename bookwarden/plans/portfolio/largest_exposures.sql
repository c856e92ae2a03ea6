-- The ten customers with the most in-force cover in each province.
WITH lives AS (
    SELECT province, customer_id, count(*) AS policy_count, sum(sum_assured)::DECIMAL(24,2) AS exposure
    FROM ({{plans/policy_least_rows}}) JOIN ({{plans/customer_least_rows}}) USING (customer_id)
    WHERE status = 'In-Force' AND sum_assured > 0
    GROUP BY ALL
), fractions AS (
    SELECT province, (row_number() OVER (PARTITION BY province ORDER BY -exposure, customer_id))::INT AS exposure_rank,
           customer_id, policy_count, exposure, 100 * exposure AS num, sum(exposure) OVER (PARTITION BY province) AS den
    FROM lives
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(7,4) AS share_pct FROM ({{plans/exact_ratios}}) WHERE exposure_rank <= 10
