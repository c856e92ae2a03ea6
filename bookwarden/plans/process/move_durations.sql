-- The number and the waits of the moves between each two steps.
WITH moves AS (
    SELECT *, (epoch_us(occurred_at) - epoch_us(previous_at)) // 1000000 AS wait
    FROM ({{plans/process/claim_moves}})
    WHERE place > 1
)
SELECT previous_name AS from_step, step_name AS to_step, count(*) AS move_count,
       count(DISTINCT claim_id) AS claim_count, sum(wait)::BIGINT AS total_seconds,
       list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS median_seconds,
       list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90_seconds
FROM moves
GROUP BY ALL
