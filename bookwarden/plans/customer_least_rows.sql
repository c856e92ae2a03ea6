-- The least row of each non-null customer id.
SELECT DISTINCT ON (customer_id) * FROM customers WHERE customer_id IS NOT NULL ORDER BY ALL NULLS LAST
