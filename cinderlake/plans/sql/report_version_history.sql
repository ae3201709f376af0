WITH kept AS (
    SELECT fod_id, extraction_date, line_id,
        [coalesce(v, '') FOR v IN [*COLUMNS(* EXCLUDE (line_id, extraction_date, file_id))]] AS content
    FROM fire_reports WHERE fod_id <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY fod_id, extraction_date)
), marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY fod_id ORDER BY extraction_date) AS starts
    FROM kept
), versions AS (
    SELECT fod_id, version_no::INTEGER AS version_no, arg_min(line_id, extraction_date) AS line_id,
        min(extraction_date) AS valid_from, count(*) AS deliveries
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY fod_id ORDER BY extraction_date) AS version_no FROM marked)
    GROUP BY 1, 2
)
SELECT fod_id, version_no, line_id, valid_from,
    lead(valid_from) OVER (PARTITION BY fod_id ORDER BY version_no) AS valid_to, deliveries
FROM versions
