-- Each submission with its failed capture rules and outcome. An id is taken by the first sound submission under it.
WITH submissions AS (
    SELECT DISTINCT *, (monthly_premium > 0 AND customer_id IN (SELECT customer_id FROM customers)) IS TRUE AS is_sound
    FROM policy_submissions
), records AS (
    SELECT *, make_timestamp(epoch_us(captured_at))::DATE AS today,
           request_type = 'New' AND (
               EXISTS (FROM policies WHERE policies.policy_id IS NOT DISTINCT FROM submissions.policy_id)
               OR count(*) FILTER (is_sound) OVER earlier > 0
           ) AS id_is_taken
    FROM submissions
    WINDOW earlier AS (
        PARTITION BY policy_id ORDER BY received_at, submission_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT submission_id, policy_id, failed_rules, outcome FROM ({{plans/controls/capture_verdicts}})
