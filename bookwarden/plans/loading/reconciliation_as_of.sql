-- Paid premiums by their outcomes against the book and against the policy version of their day.
WITH versions AS (
    SELECT policy_id, monthly_premium,
           coalesce(make_timestamp(epoch_us(valid_from))::DATE, DATE '-infinity') AS first_day,
           coalesce(make_timestamp(epoch_us(valid_to))::DATE, DATE 'infinity') AS replaced_on
    FROM ({{plans/loading/policy_versions}})
)
SELECT date_trunc('month', payment_date)::DATE AS payment_month, outcome AS book_outcome,
       CASE WHEN abs(amount - monthly_premium) > 0.01 THEN 'mismatched'
            WHEN abs(amount - monthly_premium) <= 0.01 THEN 'matched' ELSE 'unverifiable' END AS as_of_outcome,
       count(*) AS payments, sum(amount - monthly_premium)::DECIMAL(24,2) AS total_difference
FROM ({{plans/controls/reconciled_payments}}) AS payment
LEFT JOIN versions
    ON versions.policy_id = payment.policy_id AND first_day <= payment_date AND payment_date < replaced_on
GROUP BY ALL
