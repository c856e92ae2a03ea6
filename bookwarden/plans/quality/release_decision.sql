-- Failures by severity and the verdict, per table and for the book.
SELECT coalesce(table_name, 'book') AS scope,
       sum(if(severity = 'Critical', records_failed, 0))::BIGINT AS critical_failures,
       sum(if(severity = 'High', records_failed, 0))::BIGINT AS high_failures,
       sum(if(severity = 'Medium', records_failed, 0))::BIGINT AS medium_failures,
       CASE WHEN critical_failures > 0 THEN 'block' WHEN high_failures > 0 THEN 'fix'
            WHEN medium_failures > 0 THEN 'monitor' ELSE 'clean' END AS verdict,
       critical_failures = 0 AS releasable
FROM ({{plans/quality/rule_counts}})
GROUP BY ROLLUP (table_name)
