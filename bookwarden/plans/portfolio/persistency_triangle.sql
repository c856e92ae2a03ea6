-- How many policies of each monthly cohort still paid so many months on.
WITH last_payments AS (
    SELECT policy_id, max(payment_date) AS last_paid
    FROM premiums WHERE status = 'Paid' AND payment_date < DATE '2026-07-01' GROUP BY ALL
), policy_months AS (
    SELECT date_trunc('month', start_date)::DATE AS cohort_month, last_paid,
           unnest(generate_series(0, date_diff('month', start_date, DATE '2026-06-30')))::INT AS months_on
    FROM ({{plans/policy_least_rows}}) LEFT JOIN last_payments USING (policy_id)
    WHERE payment_frequency = 'Monthly' AND start_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
), fractions AS (
    SELECT cohort_month, months_on, count(*) AS policies_written,
           count(*) FILTER (last_paid >= cohort_month + to_months(months_on)) AS still_paying,
           100 * still_paying AS num, policies_written AS den
    FROM policy_months
    GROUP BY cohort_month, months_on
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(5,2) AS persistency_pct FROM ({{plans/exact_ratios}})
