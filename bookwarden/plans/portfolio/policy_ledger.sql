-- Each policy with its customer's province and the totals of its premiums and claims.
WITH paying AS (
    SELECT policy_id, count(*) AS paid, sum(amount) AS earned, max(payment_date) AS last_paid_date
    FROM premiums WHERE status = 'Paid' GROUP BY ALL
), missing AS (
    SELECT policy_id, count(*) AS missed FROM premiums WHERE status = 'Missed' GROUP BY ALL
), claiming AS (
    SELECT policy_id, count(*) AS lodged, sum(claim_amount) FILTER (decision = 'Approved') AS settled
    FROM claims GROUP BY ALL
)
SELECT policy_id, customer_id, product, status, province, coalesce(paid, 0) AS paid_count,
       coalesce(missed, 0) AS missed_count, coalesce(earned, 0)::DECIMAL(24,2) AS earned_premium, last_paid_date,
       coalesce(lodged, 0) AS claim_count, coalesce(settled, 0)::DECIMAL(24,2) AS claims_paid
FROM ({{plans/policy_least_rows}})
LEFT JOIN ({{plans/customer_least_rows}}) USING (customer_id)
LEFT JOIN paying USING (policy_id)
LEFT JOIN missing USING (policy_id)
LEFT JOIN claiming USING (policy_id)
