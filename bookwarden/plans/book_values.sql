-- Every column of the book with its type, and each of its values, null included, with the times it occurs.
WITH book_columns AS (
    SELECT 'customers' AS table_name, column_name, column_type FROM (DESCRIBE customers)
    UNION ALL SELECT 'policies', column_name, column_type FROM (DESCRIBE policies)
    UNION ALL SELECT 'premiums', column_name, column_type FROM (DESCRIBE premiums)
    UNION ALL SELECT 'claims', column_name, column_type FROM (DESCRIBE claims)
)
SELECT book_columns.*, cell, count(cells.column_name) AS times
FROM book_columns LEFT JOIN ({{plans/book_cells}}) AS cells USING (table_name, column_name)
GROUP BY ALL
