-- Each claim's path against the designed process.
SELECT claim_id, string_agg(coalesce(step_name, '?'), '>' ORDER BY place) AS path,
       min(place::INT) FILTER (
           if(place = 1, step_name = 'Submit', previous_name || '>' || step_name IN (
               'Submit>Capture', 'Capture>Return', 'Capture>Assess', 'Return>Submit',
               'Assess>Payout', 'Assess>Notify', 'Payout>Receipt', 'Notify>Close'
           )) IS NOT TRUE
       ) AS deviation_at,
       CASE WHEN deviation_at IS NOT NULL THEN 'deviates'
            WHEN last(step_name ORDER BY place) IN ('Receipt', 'Close') THEN 'complete'
            WHEN last(step_name ORDER BY place) = 'Return' THEN 'returned'
            ELSE 'open' END AS verdict
FROM ({{plans/process/claim_moves}})
GROUP BY claim_id
