-- The profile of every column. Money is ordered by size; dates as yyyy-mm-dd already sort as text.
SELECT table_name, column_name, sum(times)::BIGINT AS row_count, sum(if(cell IS NULL, times, 0))::BIGINT AS null_count,
       count(cell) AS distinct_count,
       any_value(cell ORDER BY size, cell) AS min_value,
       any_value(cell ORDER BY size DESC, cell DESC) AS max_value,
       any_value(cell ORDER BY times DESC, size, cell) AS top_value,
       max(if(cell IS NULL, 0, times)) AS top_count
FROM (SELECT *, if(column_type LIKE 'DECIMAL%', cell::DECIMAL(14,2), 0) AS size FROM ({{plans/book_values}}))
GROUP BY ALL
