-- Every different payment in the collectors' lines.
SELECT DISTINCT * EXCLUDE (line_id, outcome) FROM ({{plans/loading/parsed_payment_lines}}) WHERE outcome = 'loaded'
