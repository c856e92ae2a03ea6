-- Each policy's row in the book, without a time of capture, and its usable submissions.
FROM ({{plans/policy_least_rows}})
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (corrects_id, request_type, received_at)
FROM policy_submissions
WHERE policy_id IS NOT NULL
  AND monthly_premium > 0
  AND customer_id IN (SELECT customer_id FROM customers)
  AND (request_type = 'New' AND policy_id IN (SELECT policy_id FROM policies)) IS NOT TRUE
