-- Each collector's line with its outcome and, if it loads, its typed fields.
WITH split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS fields FROM payment_lines
), outcomes AS (
    SELECT line_id,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank'
                WHEN fields[1] = 'payment_id' THEN 'header'
                WHEN len(fields) != 5 THEN 'field_count'
                WHEN fields[1] IS NULL THEN 'no_id'
                WHEN length(fields[1]) > 12 OR length(fields[2]) > 10 OR length(fields[5]) > 10 THEN 'too_long'
                WHEN length(fields[3]) != 10 OR try_cast(fields[3] AS DATE)::VARCHAR IS DISTINCT FROM fields[3]
                    THEN 'bad_date'
                WHEN NOT regexp_full_match(fields[4], '-?\d{1,12}(\.\d\d?)?') THEN 'bad_amount'
                ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded', fields, NULL) AS good
    FROM split
)
SELECT line_id, outcome, good[1] AS payment_id, good[2] AS policy_id, good[3]::DATE AS payment_date,
       good[4]::DECIMAL(14,2) AS amount, good[5] AS status
FROM outcomes
