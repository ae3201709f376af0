WITH cells AS (
    SELECT *, true AS is_cell FROM source_values UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(*)))
)
SELECT field_name, count(is_cell) - count(v) AS null_count, count(*) FILTER (v = '') AS empty_count,
    count(DISTINCT nullif(v, '')) AS distinct_values, max(length(v))::INTEGER AS max_length,
    count(is_cell) = count(nullif(v, '')) AS always_present
FROM source_fields LEFT JOIN cells USING (field_name)
GROUP BY 1
