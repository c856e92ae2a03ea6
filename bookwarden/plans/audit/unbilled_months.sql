-- Runs of months in which an in-force monthly policy has no transaction.
WITH due AS (
    SELECT policy_id, monthly_premium,
           unnest(generate_series(
               greatest(date_trunc('month', start_date), DATE '2024-01-01'), DATE '2026-06-01', INTERVAL 1 MONTH
           ))::DATE AS due_month
    FROM ({{plans/policy_least_rows}})
    WHERE status = 'In-Force' AND payment_frequency = 'Monthly' AND start_date IS NOT NULL
), missing AS (
    SELECT *, due_month - to_months((row_number() OVER (PARTITION BY policy_id ORDER BY due_month))::INT) AS run
    FROM due
    ANTI JOIN premiums ON premiums.policy_id = due.policy_id AND date_trunc('month', payment_date) = due_month
)
SELECT policy_id, min(due_month) AS first_month, max(due_month) AS last_month, count(*)::INT AS month_count,
       (sum(monthly_premium) FILTER (monthly_premium > 0))::DECIMAL(24,2) AS unbilled_amount
FROM missing
GROUP BY policy_id, run
