-- Every cell of the book as text.
WITH customers_text AS (SELECT COLUMNS(*)::VARCHAR FROM customers),
     policies_text AS (SELECT COLUMNS(*)::VARCHAR FROM policies),
     premiums_text AS (SELECT COLUMNS(*)::VARCHAR FROM premiums),
     claims_text AS (SELECT COLUMNS(*)::VARCHAR FROM claims)
SELECT 'customers' AS table_name, * FROM customers_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'policies', * FROM policies_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'premiums', * FROM premiums_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'claims', * FROM claims_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
