WITH classed AS (
    SELECT extraction_date,
        CASE WHEN coalesce(fod_id, '') = '' THEN 'no_id'
             WHEN row_number() OVER (PARTITION BY fod_id ORDER BY extraction_date, line_id) = 1 THEN 'new'
             WHEN row_number() OVER (PARTITION BY content ORDER BY extraction_date, line_id) > 1 THEN 'repeated'
             ELSE 'corrected' END AS kind
    FROM (
        SELECT *, [coalesce(v, '') FOR v IN [*COLUMNS(* EXCLUDE (line_id, extraction_date, file_id))]] AS content
        FROM fire_reports
    )
)
SELECT extraction_date, count(*) FILTER (kind = 'no_id') AS no_id_lines, count(*) FILTER (kind = 'new') AS new_lines,
    count(*) FILTER (kind = 'repeated') AS repeated_lines, count(*) FILTER (kind = 'corrected') AS corrected_lines
FROM classed
GROUP BY 1
