-- The number of rows in each table of the book.
SELECT unnest(['customers', 'policies', 'premiums', 'claims']) AS table_name,
       unnest([(SELECT count(*) FROM customers), (SELECT count(*) FROM policies),
               (SELECT count(*) FROM premiums), (SELECT count(*) FROM claims)]) AS "rows"
