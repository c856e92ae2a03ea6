-- One rule's line of the scorecard.
SELECT * EXCLUDE (list_position) FROM ({{plans/quality/scorecard}}) WHERE rule_id = '$rule_id'
