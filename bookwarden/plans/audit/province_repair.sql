-- Each invalid province with the nearest valid one. DuckDB counts edits in bytes, so wide characters become '?'.
WITH invalid AS (
    SELECT province, count(*) AS row_count FROM customers WHERE province NOT IN ({{plans/valid_provinces}}) GROUP BY ALL
), compared AS (
    SELECT *, levenshtein(lower(regexp_replace(trim(province, ' '), '[^[:ascii:]]', '?', 'g')), lower(name)) AS edits
    FROM (SELECT *, unnest((SELECT list(province_name) FROM ({{plans/valid_provinces}}))) AS name FROM invalid)
)
SELECT province, row_count, first(name ORDER BY edits, name) FILTER (edits <= 2) AS suggested_province,
       min(edits::INT) FILTER (edits <= 2) AS edit_distance
FROM compared
GROUP BY ALL
