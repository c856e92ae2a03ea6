-- The state of the book before its feeds are applied, and a month later after them.
WITH new_customers AS (
    SELECT * EXCLUDE (fields_corrected) FROM ({{plans/loading/corrected_customers}})
), submitted AS (
    SELECT * EXCLUDE (submission_id) FROM ({{streaming/current_policies}}) WHERE submission_id IS NOT NULL
), new_policies AS (
    FROM policies ANTI JOIN submitted USING (policy_id) UNION ALL BY NAME FROM submitted
), new_premiums AS (
    SELECT * EXCLUDE (origin) FROM ({{plans/loading/merged_premiums}})
)
SELECT 'opening' AS book_state, * FROM ({{plans/loading/book_state}})
UNION ALL
SELECT 'closing', * FROM (
    WITH customers AS (FROM new_customers), policies AS (FROM new_policies), premiums AS (FROM new_premiums)
    FROM ({{plans/loading/book_state on 2026-08-01}})
)
