-- Each paid premium against its policy's premium.
SELECT * EXCLUDE (payment_date) FROM ({{plans/controls/reconciled_payments}})
