-- The failures of the capture rules before and after corrections, province repair and deduplication.
WITH corrected AS (
    SELECT * EXCLUDE (fields_corrected) FROM ({{plans/loading/corrected_customers}})
), respellings AS (
    WITH customers AS (FROM corrected) FROM ({{plans/audit/province_repair}})
), deduplicated AS (
    SELECT DISTINCT ON (policy_id) * FROM policies ORDER BY ALL NULLS LAST
), mended AS (
    WITH policies AS (FROM deduplicated), customers AS (
        SELECT corrected.* REPLACE (coalesce(suggested_province, province) AS province)
        FROM corrected LEFT JOIN respellings USING (province)
    )
    SELECT rule_id, records_failed AS failed_after FROM ({{plans/quality/rule_counts}})
)
SELECT rule_id, severity, records_failed AS failed_before, failed_after, failed_after - records_failed AS failed_change
FROM ({{plans/quality/rule_counts}}) JOIN mended USING (rule_id)
WHERE control_point = 'capture'
