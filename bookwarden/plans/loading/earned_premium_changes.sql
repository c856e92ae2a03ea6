-- Monthly earned premium by product, summed afresh before and after the merge.
WITH both_sides AS (
    FROM (FROM premiums UNION ALL BY NAME FROM ({{plans/loading/merged_premiums}}))
    WHERE status = 'Paid' AND amount IS NOT NULL
)
SELECT product, date_trunc('month', payment_date)::DATE AS payment_month,
       sum(if(origin IS NULL, amount, 0))::DECIMAL(24,2) AS earned_before,
       sum(if(origin IS NULL, 0, amount))::DECIMAL(24,2) AS earned_after,
       sum(if(origin IS NULL, -amount, amount))::DECIMAL(24,2) AS earned_change
FROM both_sides JOIN ({{plans/policy_least_rows}}) USING (policy_id)
GROUP BY ALL
