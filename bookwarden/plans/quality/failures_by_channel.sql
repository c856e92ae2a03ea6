-- Each rule's counts by sales channel.
WITH counts AS (
    SELECT rule_id, channel, count(*) AS records_checked, count(*) FILTER (rule_id IN failed) AS records_failed
    FROM ({{plans/quality/rule_labels}}) JOIN ({{plans/quality/row_failures}}) USING (table_name)
    WHERE table_name != 'customers'
    GROUP BY ALL
), fractions AS (
    SELECT *, 'rate' AS kind, 100 * records_failed AS num, records_checked AS den FROM counts
    UNION ALL
    SELECT *, 'share', 100 * records_failed, sum(records_failed) OVER (PARTITION BY rule_id) FROM counts
)
SELECT * EXCLUDE (kind, ratio),
       max(ratio::DECIMAL(5,2)) FILTER (kind = 'rate') AS failure_pct,
       max(ratio::DECIMAL(5,2)) FILTER (kind = 'share') AS share_pct
FROM ({{plans/exact_ratios}})
GROUP BY ALL
