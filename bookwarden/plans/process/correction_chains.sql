-- Each submission with the first capture that it goes back to.
WITH RECURSIVE captures AS (
    SELECT DISTINCT submission_id, corrects_id, captured_at FROM policy_submissions
), families AS (
    SELECT submission_id, captured_at, submission_id AS root_id, captured_at AS root_at, 0 AS depth
    FROM captures AS child
    ANTI JOIN captures AS parent ON parent.submission_id = child.corrects_id AND parent.captured_at < child.captured_at
    UNION ALL
    SELECT child.submission_id, child.captured_at, root_id, root_at, depth + 1
    FROM captures AS child
    JOIN families AS parent ON parent.submission_id = child.corrects_id AND parent.captured_at < child.captured_at
)
SELECT submission_id, root_id, depth, (epoch_us(captured_at) - epoch_us(root_at)) // 1000000 AS seconds_since_root,
       count(*) OVER (PARTITION BY root_id) AS family_size
FROM families
