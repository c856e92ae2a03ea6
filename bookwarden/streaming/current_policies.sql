-- Each policy as its latest usable submission, or else the book, has it.
SELECT DISTINCT ON (policy_id) * EXCLUDE (captured_at)
FROM ({{plans/loading/policy_records}})
ORDER BY captured_at DESC NULLS LAST, submission_id DESC
