-- How late and how often each feed delivered each month's records.
WITH deliveries(feed, record_id, event_at, received_at) AS (
    SELECT 'policy_submissions', submission_id, epoch_us(captured_at), epoch_us(received_at) FROM policy_submissions
    UNION ALL SELECT 'claim_steps', step_id, epoch_us(occurred_at), epoch_us(received_at) FROM claim_steps
), arrivals AS (
    SELECT *, (received_at - event_at) // 1000000 AS delay, count(*) AS copies FROM deliveries GROUP BY ALL
), fractions AS (
    SELECT feed, date_trunc('month', make_timestamp(event_at))::DATE AS event_month, count(*) AS records,
           sum(copies - 1)::BIGINT AS repeated_deliveries, count(*) FILTER (delay < 0) AS wrong_clocks,
           count(*) FILTER (delay > 86400) AS late_records, list(delay ORDER BY delay) AS delays,
           100 * late_records AS num, records AS den
    FROM arrivals
    GROUP BY feed, event_month
)
SELECT * EXCLUDE (delays, ratio), ratio::DECIMAL(5,2) AS late_pct,
       delays[(50 * records + 99) // 100] AS median_delay_seconds,
       delays[(99 * records + 99) // 100] AS p99_delay_seconds
FROM ({{plans/exact_ratios}})
