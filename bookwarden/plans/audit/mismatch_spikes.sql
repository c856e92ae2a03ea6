-- Monthly mismatches by channel against the six months before.
WITH monthly AS (
    SELECT channel, date_trunc('month', payment_date)::DATE AS payment_month, count(*) AS payments,
           count(*) FILTER (outcome = 'mismatched') AS mismatches
    FROM ({{plans/controls/reconciled_payments}}) JOIN ({{plans/policy_least_rows}}) USING (policy_id)
    WHERE payment_date IS NOT NULL
    GROUP BY ALL
), based AS (
    SELECT this.*, coalesce(sum(earlier.payments), 0)::BIGINT AS base_payments,
           coalesce(sum(earlier.mismatches), 0)::BIGINT AS base_mismatches
    FROM monthly AS this
    LEFT JOIN monthly AS earlier
        ON earlier.channel IS NOT DISTINCT FROM this.channel
        AND date_diff('month', earlier.payment_month, this.payment_month) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT *, mismatches >= 5 AND base_payments > 0 AND mismatches * base_payments > 3 * base_mismatches * payments AS alert
FROM based
