-- The views' figures on the raw book and on the validated one.
WITH kept_policies AS (
    SELECT * EXCLUDE (is_kept) FROM ({{plans/controls/policy_validity}}) WHERE is_kept
), kept_premiums AS (
    FROM premiums SEMI JOIN kept_policies USING (policy_id)
), kept_claims AS (
    SELECT claims.* FROM claims JOIN kept_policies USING (policy_id) WHERE (claim_amount > sum_assured) IS NOT TRUE
), both_sides AS (
    SELECT * RENAME (measure_value AS raw) FROM ({{plans/metrics/view_figures}})
    UNION ALL BY NAME
    FROM (
        WITH policies AS (FROM kept_policies), premiums AS (FROM kept_premiums), claims AS (FROM kept_claims)
        SELECT * RENAME (measure_value AS validated) FROM ({{plans/metrics/view_figures}})
    )
)
SELECT view_name, group_1, group_2, measure, max(raw) AS raw_value, max(validated) AS validated_value,
       (max(validated) - max(raw))::DECIMAL(30,6) AS value_change
FROM both_sides
GROUP BY ALL
