-- The sizes, the failures by severity and the headline figures of the book.
SELECT (SELECT count(*) FROM customers) AS customer_rows, (SELECT count(*) FROM policies) AS policy_rows,
       (SELECT count(*) FROM premiums) AS premium_rows, (SELECT count(*) FROM claims) AS claim_rows,
       critical_failures, high_failures, medium_failures, summary.*
FROM ({{plans/quality/release_decision}}), ({{plans/metrics/exec_summary}}) AS summary
WHERE scope = 'book'
