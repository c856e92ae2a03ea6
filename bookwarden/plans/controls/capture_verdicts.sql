-- The rows of `records`, which has the columns `today` and `id_is_taken`, with their failed capture rules and outcome.
SELECT records.*,
       concat_ws(',',
           if(sum_assured IS NULL, 'DQ01', NULL),
           if(customer.customer_id IS NOT NULL AND gender IS NULL, 'DQ02', NULL),
           if(monthly_premium > 0, NULL, 'DQ03'),
           if(start_date > today, 'DQ04', NULL),
           if(customer.customer_id IS NULL OR year(today) - year(date_of_birth) BETWEEN 18 AND 90, NULL, 'DQ05'),
           if(id_is_taken, 'DQ06', NULL),
           if(customer.customer_id IS NULL, 'DQ07', NULL),
           if(province NOT IN ({{plans/valid_provinces}}), 'DQ08', NULL)
       ) AS failed_rules,
       if(monthly_premium > 0 AND NOT id_is_taken AND customer.customer_id IS NOT NULL, 'accepted', 'returned')
           AS outcome
FROM records LEFT JOIN ({{plans/customer_least_rows}}) AS customer ON customer.customer_id = records.customer_id
