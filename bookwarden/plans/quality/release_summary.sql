-- The rows that loading and validation leave out, and the verdict and headline figures of what remains.
WITH raw_rows AS ({{plans/loading/row_counts}})
FROM (
    WITH {{plans/loading/loaded_tables}}, loaded_rows AS ({{plans/loading/row_counts}}), kept_policies AS (
        SELECT * EXCLUDE (is_kept) FROM ({{plans/controls/policy_validity}}) WHERE is_kept
    ), kept_premiums AS (
        FROM premiums SEMI JOIN kept_policies USING (policy_id)
    ), kept_claims AS (
        SELECT claims.* FROM claims JOIN kept_policies USING (policy_id) WHERE (claim_amount > sum_assured) IS NOT TRUE
    )
    FROM (
        WITH policies AS (FROM kept_policies), premiums AS (FROM kept_premiums), claims AS (FROM kept_claims),
             sizes AS (
                 SELECT (SELECT sum("rows") FROM raw_rows)::BIGINT AS raw,
                        (SELECT sum("rows") FROM loaded_rows)::BIGINT AS loaded,
                        (SELECT sum("rows") FROM ({{plans/loading/row_counts}}))::BIGINT AS kept
             )
        SELECT raw - loaded AS rows_quarantined, loaded - kept AS rows_withheld, kept AS rows_released,
               critical_failures, high_failures, medium_failures, verdict, summary.*
        FROM sizes, ({{plans/quality/release_decision}}), ({{plans/metrics/exec_summary}}) AS summary
        WHERE scope = 'book'
    )
)
