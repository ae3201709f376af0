WITH deliveries AS (
    SELECT extraction_date, count(*) AS line_count,
        count(*) FILTER (complete AND (start_date IS NULL OR end_date IS NULL)) AS fatal_lines
    FROM lines GROUP BY 1
), stored AS (
    SELECT min(extraction_date) AS stored_on
    FROM cleansed JOIN deliveries USING (extraction_date) WHERE fatal_lines = 0
    GROUP BY discovery_date, cont_date, latitude, longitude
)
SELECT extraction_date, if(fatal_lines > 0, 'failed', 'loaded') AS status, line_count, fatal_lines,
    (SELECT count(*) FROM stored WHERE stored_on = extraction_date) AS inserted_rows
FROM deliveries
