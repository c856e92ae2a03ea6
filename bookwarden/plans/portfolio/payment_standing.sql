-- Each claim with its policy's payments in the 90 days up to it.
WITH standing AS (
    SELECT policy_id, claim_date,
           count(*) FILTER (status = 'Paid' AND payment_date >= claim_date - 90) AS paid,
           count(*) FILTER (status = 'Missed' AND payment_date >= claim_date - 90) AS missed,
           sum(amount) FILTER (status = 'Paid' AND payment_date >= claim_date - 90) AS collected,
           max(payment_date) FILTER (status = 'Paid') AS last_paid_date
    FROM (SELECT DISTINCT policy_id, claim_date FROM claims) JOIN premiums USING (policy_id)
    WHERE payment_date <= claim_date
    GROUP BY ALL
)
SELECT claim_id, policy_id, claim_date, coalesce(paid, 0) AS paid_count, coalesce(missed, 0) AS missed_count,
       coalesce(collected, 0)::DECIMAL(24,2) AS paid_amount, last_paid_date
FROM claims LEFT JOIN standing USING (policy_id, claim_date)
