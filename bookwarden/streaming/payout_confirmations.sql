-- Each payout with the first receipt of its claim within 168 hours.
SELECT DISTINCT ON (payout.step_id)
       payout.step_id AS payout_step_id, payout.claim_id, payout.occurred_at AS paid_at,
       receipt.step_id AS receipt_step_id,
       (epoch_us(receipt.occurred_at) - epoch_us(payout.occurred_at)) // 1000000 AS wait_seconds,
       receipt.step_id IS NOT NULL AS confirmed
FROM (FROM claim_steps WHERE step_name = 'Payout') AS payout
LEFT JOIN (FROM claim_steps WHERE step_name = 'Receipt') AS receipt
    ON receipt.claim_id = payout.claim_id
    AND receipt.occurred_at BETWEEN payout.occurred_at AND payout.occurred_at + INTERVAL 168 HOURS
ORDER BY receipt.occurred_at, receipt.step_id
