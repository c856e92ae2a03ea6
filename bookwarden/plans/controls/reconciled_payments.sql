-- Each paid premium, with its date, against its policy's premium.
SELECT payment_id, policy_id, payment_date, amount, monthly_premium AS expected_amount,
       amount - monthly_premium AS difference,
       CASE WHEN abs(difference) > 0.01 THEN 'mismatched' WHEN abs(difference) <= 0.01 THEN 'matched'
            ELSE 'unverifiable' END AS outcome
FROM (FROM premiums WHERE status = 'Paid') LEFT JOIN ({{plans/policy_least_rows}}) USING (policy_id)
