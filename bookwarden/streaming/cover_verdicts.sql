-- Each claim with whether its cover blocks its approval.
SELECT * EXCLUDE (decision, excess_amount) FROM ({{plans/controls/claim_approval_control}})
