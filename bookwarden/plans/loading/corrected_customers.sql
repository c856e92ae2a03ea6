-- The customers after the latest usable correction of each field.
WITH winners AS (
    SELECT DISTINCT ON (customer_id, field_name) *
    FROM customer_corrections
    WHERE field_name IN ('gender', 'smoker_status', 'province')
       OR field_name = 'date_of_birth'
          AND (new_value IS NULL OR length(new_value) = 10 AND try_cast(new_value AS DATE)::VARCHAR = new_value)
    ORDER BY corrected_at DESC, correction_id DESC
), changes AS (
    SELECT customer_id, map_from_entries(list((field_name, new_value))) AS new FROM winners GROUP BY ALL
)
SELECT customer_id,
       if(map_contains(new, 'date_of_birth'), new['date_of_birth']::DATE, date_of_birth) AS date_of_birth,
       if(map_contains(new, 'gender'), new['gender'], gender) AS gender,
       if(map_contains(new, 'smoker_status'), new['smoker_status'], smoker_status) AS smoker_status,
       if(map_contains(new, 'province'), new['province'], province) AS province,
       coalesce(cardinality(new), 0)::INT AS fields_corrected
FROM customers LEFT JOIN changes USING (customer_id)
