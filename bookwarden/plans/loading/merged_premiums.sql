-- The premiums after each payment's latest line has been applied.
WITH winners AS (
    SELECT DISTINCT ON (payment_id) payment_id, policy_id, payment_date, amount, status
    FROM ({{plans/loading/parsed_payment_lines}}) JOIN payment_lines USING (line_id)
    WHERE outcome = 'loaded'
    ORDER BY received_at DESC, line_id DESC
)
SELECT *, 'kept' AS origin FROM premiums ANTI JOIN winners USING (payment_id)
UNION ALL
SELECT *, if(payment_id IN (SELECT payment_id FROM premiums), 'updated', 'inserted') FROM winners
