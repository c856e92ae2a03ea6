-- Runs of months with a missed premium and no paid one.
WITH behind AS (
    SELECT policy_id, date_trunc('month', payment_date)::DATE AS due_month FROM premiums WHERE status = 'Missed'
    EXCEPT
    SELECT policy_id, date_trunc('month', payment_date)::DATE FROM premiums WHERE status = 'Paid'
), numbered AS (
    SELECT *, due_month - to_months((row_number() OVER (PARTITION BY policy_id ORDER BY due_month))::INT) AS spell
    FROM behind JOIN ({{plans/policy_least_rows}}) USING (policy_id)
    WHERE due_month IS NOT NULL
), spells AS (
    SELECT policy_id, min(due_month) AS first_month, max(due_month) AS last_month, count(*)::INT AS month_count,
           (sum(monthly_premium) FILTER (monthly_premium > 0))::DECIMAL(24,2) AS arrears_amount
    FROM numbered
    GROUP BY policy_id, spell
)
SELECT *,
       EXISTS (
           FROM premiums
           WHERE premiums.policy_id = spells.policy_id AND status = 'Paid' AND payment_date > last_day(last_month)
       ) AS resumed
FROM spells
