-- Every row of the book with the list of standing rules that it fails on $today.
WITH policy AS ({{plans/policy_least_rows}}), verdicts AS (
    SELECT 'customers' AS table_name, customer_id AS record_id, NULL AS channel, date_of_birth AS dated,
           [if(gender IS NULL, 'DQ02', NULL),
            if(year(DATE '$today') - year(date_of_birth) BETWEEN 18 AND 90, NULL, 'DQ05'),
            if(province NOT IN ({{plans/valid_provinces}}), 'DQ08', NULL)] AS failed
    FROM customers
    UNION ALL
    SELECT 'policies', policy_id, channel, start_date,
           [if(sum_assured IS NULL, 'DQ01', NULL),
            if(monthly_premium > 0, NULL, 'DQ03'),
            if(start_date > DATE '$today', 'DQ04', NULL),
            if(row_number() OVER (PARTITION BY policy_id ORDER BY whole_row) > 1, 'DQ06', NULL),
            if(customer_id IN (SELECT customer_id FROM customers), NULL, 'DQ07')]
    FROM policies AS whole_row
    UNION ALL
    SELECT 'claims', claim_id, channel, claim_date, [if(claim_amount > sum_assured, 'DQ09', NULL)]
    FROM claims LEFT JOIN policy USING (policy_id)
    UNION ALL
    SELECT 'premiums', payment_id, channel, payment_date,
           [if(premiums.status = 'Paid' AND abs(amount - monthly_premium) > 0.01, 'DQ10', NULL)]
    FROM premiums LEFT JOIN policy USING (policy_id)
)
SELECT * REPLACE (list_sort(list_distinct(failed)) AS failed) FROM verdicts
