WITH steps AS (
    SELECT id, field_name, coalesce(v, '') AS new,
        lag(coalesce(v, '')) OVER (PARTITION BY id, field_name ORDER BY extraction_date, line_id) AS old
    FROM (SELECT fod_id AS id, * FROM fire_reports WHERE fod_id <> '')
    UNPIVOT INCLUDE NULLS (v FOR field_name IN (COLUMNS(* EXCLUDE (id, line_id, extraction_date, file_id))))
)
SELECT field_name, count(*) FILTER (old = '') AS times_filled, count(*) FILTER (new = '') AS times_cleared,
    count(*) FILTER (old <> '' AND new <> '') AS times_changed, count(DISTINCT id) AS fires_affected
FROM source_fields LEFT JOIN (FROM steps WHERE old <> new) USING (field_name)
GROUP BY 1
