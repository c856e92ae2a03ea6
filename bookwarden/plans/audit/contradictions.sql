-- Policies whose dates or status contradict their payments, claims or customer.
WITH policy AS ({{plans/policy_least_rows}}), evidence AS (
    SELECT policy_id, 'payment_before_start' AS finding
    FROM premiums JOIN policy USING (policy_id) WHERE payment_date < start_date
    UNION ALL
    SELECT policy_id, 'claim_before_start' FROM claims JOIN policy USING (policy_id) WHERE claim_date < start_date
    UNION ALL
    SELECT policy_id, 'paid_on_cancelled'
    FROM premiums JOIN policy USING (policy_id) WHERE premiums.status = 'Paid' AND policy.status = 'Cancelled'
    UNION ALL
    SELECT policy_id, 'claims_over_cover' FROM claims JOIN policy USING (policy_id) WHERE decision = 'Approved'
    QUALIFY sum(claim_amount) OVER (PARTITION BY policy_id) > sum_assured
    UNION ALL
    SELECT policy_id, 'claimed_without_claim' FROM policy ANTI JOIN claims USING (policy_id) WHERE status = 'Claimed'
    UNION ALL
    SELECT policy_id, 'start_before_birth'
    FROM policy JOIN ({{plans/customer_least_rows}}) USING (customer_id) WHERE start_date < date_of_birth
)
SELECT *, count(*) AS row_count FROM evidence GROUP BY ALL
