-- Paid claims by month of claim and months until payout, with the chain-ladder estimate of what is still to pay.
WITH payouts AS (
    SELECT claim_id, make_timestamp(epoch_us(min(occurred_at)))::DATE AS paid_on
    FROM claim_steps
    WHERE step_name = 'Payout'
    GROUP BY ALL
    HAVING paid_on < DATE '$today'
), approved AS (
    SELECT date_trunc('month', claim_date)::DATE AS claim_month, claim_amount,
           CASE WHEN paid_on < claim_date THEN 0 ELSE date_diff('month', claim_date, paid_on) END AS paid_at_lag
    FROM (SELECT DISTINCT ON (claim_id) * FROM claims WHERE claim_id IS NOT NULL ORDER BY ALL NULLS LAST)
    LEFT JOIN payouts USING (claim_id)
    WHERE decision = 'Approved' AND claim_amount IS NOT NULL AND claim_date < DATE '$today'
), lags AS (
    SELECT claim_month, unnest(generate_series(0, date_diff('month', claim_month, DATE '$today' - 1)))::INT AS lag_months
    FROM (SELECT DISTINCT claim_month FROM approved)
), cells AS (
    SELECT claim_month, lag_months, count(*) FILTER (paid_at_lag = lag_months) AS paid_count,
           coalesce(sum(claim_amount) FILTER (paid_at_lag = lag_months), 0)::DECIMAL(24,2) AS paid_amount,
           coalesce(sum(claim_amount) FILTER (paid_at_lag <= lag_months), 0)::DECIMAL(24,2) AS cumulative_paid
    FROM lags JOIN approved USING (claim_month)
    GROUP BY ALL
), factors AS (
    SELECT later.lag_months,
           coalesce(sum(later.cumulative_paid) / nullif(sum(earlier.cumulative_paid), 0), 1)::DOUBLE AS factor
    FROM cells AS later
    LEFT JOIN cells AS earlier ON earlier.claim_month = later.claim_month AND earlier.lag_months = later.lag_months - 1
    GROUP BY ALL
)
SELECT cells.*, factor AS development_factor,
       cumulative_paid * (SELECT coalesce(product(ahead.factor), 1) - 1
                          FROM factors AS ahead WHERE ahead.lag_months > cells.lag_months) AS still_to_pay
FROM cells JOIN factors USING (lag_months)
