-- The in-force share of each start year's policy rows.
WITH fractions AS (
    SELECT year(start_date)::INT AS cohort_year, count(*) AS policies_written,
           count(*) FILTER (status = 'In-Force') AS still_in_force,
           100 * still_in_force AS num, policies_written AS den
    FROM policies
    GROUP BY cohort_year
    HAVING cohort_year IS NOT NULL
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(5,2) AS persistency_pct FROM ({{plans/exact_ratios}})
