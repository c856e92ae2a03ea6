-- Each step of a claim once, with its place and the step before it.
SELECT *, row_number() OVER in_order AS place, lag(step_name) OVER in_order AS previous_name,
       lag(occurred_at) OVER in_order AS previous_at
FROM (SELECT DISTINCT step_id, claim_id, step_name, occurred_at FROM claim_steps WHERE claim_id IS NOT NULL)
WINDOW in_order AS (PARTITION BY claim_id ORDER BY occurred_at, step_id)
