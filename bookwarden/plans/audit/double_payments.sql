-- Clusters of equal amounts on one policy, close in time, under several ids.
WITH transactions AS (
    SELECT 'premiums' AS table_name, payment_id AS id, policy_id, payment_date AS dated, amount, 5 AS gap
    FROM premiums WHERE status = 'Paid'
    UNION ALL
    SELECT 'claims', claim_id, policy_id, claim_date, claim_amount, 30 FROM claims WHERE decision = 'Approved'
), breaks AS (
    SELECT *, dated - lag(dated) OVER (PARTITION BY table_name, policy_id, amount ORDER BY dated) > gap AS is_break
    FROM transactions
    WHERE COLUMNS(*) IS NOT NULL AND amount > 0
), clustered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY table_name, policy_id, amount ORDER BY dated) AS cluster
    FROM breaks
)
SELECT table_name, policy_id, amount, min(dated) AS first_date, max(dated) AS last_date, count(DISTINCT id) AS id_count,
       (amount * (id_count - 1))::DECIMAL(24,2) AS excess_amount
FROM clustered
GROUP BY table_name, policy_id, amount, cluster
HAVING id_count > 1
