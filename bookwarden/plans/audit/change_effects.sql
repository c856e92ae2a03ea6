-- The figures of the earlier load, of that after the removals, after the alterations too, and of the current load.
WITH gone_customers AS (FROM customers_prior EXCEPT ALL FROM customers),
     come_customers AS (FROM customers EXCEPT ALL FROM customers_prior),
     second_customers AS (FROM customers_prior EXCEPT ALL FROM gone_customers ANTI JOIN come_customers USING (customer_id)),
     third_customers AS (FROM customers EXCEPT ALL FROM come_customers ANTI JOIN gone_customers USING (customer_id)),
     gone_policies AS (FROM policies_prior EXCEPT ALL FROM policies),
     come_policies AS (FROM policies EXCEPT ALL FROM policies_prior),
     second_policies AS (FROM policies_prior EXCEPT ALL FROM gone_policies ANTI JOIN come_policies USING (policy_id)),
     third_policies AS (FROM policies EXCEPT ALL FROM come_policies ANTI JOIN gone_policies USING (policy_id)),
     gone_premiums AS (FROM premiums_prior EXCEPT ALL FROM premiums),
     come_premiums AS (FROM premiums EXCEPT ALL FROM premiums_prior),
     second_premiums AS (FROM premiums_prior EXCEPT ALL FROM gone_premiums ANTI JOIN come_premiums USING (payment_id)),
     third_premiums AS (FROM premiums EXCEPT ALL FROM come_premiums ANTI JOIN gone_premiums USING (payment_id)),
     gone_claims AS (FROM claims_prior EXCEPT ALL FROM claims),
     come_claims AS (FROM claims EXCEPT ALL FROM claims_prior),
     second_claims AS (FROM claims_prior EXCEPT ALL FROM gone_claims ANTI JOIN come_claims USING (claim_id)),
     third_claims AS (FROM claims EXCEPT ALL FROM come_claims ANTI JOIN gone_claims USING (claim_id)), books AS (
    SELECT 1 AS book, * FROM (WITH {{plans/prior_tables}} FROM ({{plans/audit/figures_and_sizes}}))
    UNION ALL
    SELECT 2, * FROM (
        WITH customers AS (FROM second_customers), policies AS (FROM second_policies),
             premiums AS (FROM second_premiums), claims AS (FROM second_claims)
        FROM ({{plans/audit/figures_and_sizes}})
    )
    UNION ALL
    SELECT 3, * FROM (
        WITH customers AS (FROM third_customers), policies AS (FROM third_policies),
             premiums AS (FROM third_premiums), claims AS (FROM third_claims)
        FROM ({{plans/audit/figures_and_sizes}})
    )
    UNION ALL
    SELECT 4, * FROM ({{plans/audit/figures_and_sizes}})
), by_book AS (
    SELECT view_name, group_1, group_2, measure, map_from_entries(list((book, measure_value))) AS figure
    FROM books
    GROUP BY ALL
)
SELECT * EXCLUDE (figure), figure[1] AS prior_value,
       (coalesce(figure[2], 0) - coalesce(figure[1], 0))::DECIMAL(30,6) AS removed_effect,
       (coalesce(figure[3], 0) - coalesce(figure[2], 0))::DECIMAL(30,6) AS altered_effect,
       (coalesce(figure[4], 0) - coalesce(figure[3], 0))::DECIMAL(30,6) AS added_effect,
       figure[4] AS current_value
FROM by_book
