-- Monthly and trailing-year figures for every product and month.
WITH months AS (
    SELECT product,
           unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS report_month
    FROM (SELECT DISTINCT product FROM ({{plans/policy_least_rows}}))
), flows AS (
    SELECT product, date_trunc('month', dated) AS flow_month, sum(earned) AS earned, sum(settled) AS settled
    FROM ({{plans/product_cash_flows}})
    GROUP BY ALL
), fractions AS (
    SELECT months.*,
           sum(if(flow_month = report_month, earned, 0))::DECIMAL(24,2) AS earned_premium,
           sum(if(flow_month = report_month, settled, 0))::DECIMAL(24,2) AS claims_paid,
           coalesce(sum(earned), 0)::DECIMAL(24,2) AS earned_12m,
           coalesce(sum(settled), 0)::DECIMAL(24,2) AS claims_12m,
           100 * claims_12m AS num, earned_12m AS den
    FROM months
    LEFT JOIN flows
        ON flows.product IS NOT DISTINCT FROM months.product
        AND date_diff('month', flow_month, report_month) BETWEEN 0 AND 11
    GROUP BY months.product, report_month
)
SELECT * EXCLUDE (ratio), ratio::DECIMAL(18,2) AS loss_ratio_12m_pct FROM ({{plans/exact_ratios}})
