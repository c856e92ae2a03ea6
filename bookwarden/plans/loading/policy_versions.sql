-- Every version of each policy with the period in which it was valid.
WITH records AS (
    SELECT *, (customer_id, product, channel, status, start_date, sum_assured, monthly_premium, payment_frequency)
        AS terms
    FROM ({{plans/loading/policy_records}})
), openers AS (
    FROM records
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY policy_id ORDER BY captured_at NULLS FIRST, submission_id)
)
SELECT * EXCLUDE (terms, submission_id, captured_at), (row_number() OVER in_order)::INT AS version_no, submission_id,
       captured_at AS valid_from, lead(captured_at) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY policy_id ORDER BY captured_at NULLS FIRST, submission_id)
