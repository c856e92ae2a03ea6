-- Each policy row with whether it passes the Critical rules.
SELECT *,
       (row_number() OVER (PARTITION BY policy_id ORDER BY whole_row) = 1
        AND monthly_premium > 0
        AND customer_id IN (SELECT customer_id FROM customers)) IS TRUE AS is_kept
FROM policies AS whole_row
