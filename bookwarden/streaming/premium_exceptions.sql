-- The paid premiums that don't match or can't be verified.
FROM ({{plans/controls/reconciled_payments}}) WHERE outcome != 'matched'
