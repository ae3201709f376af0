-- Readings of the input tables that several statements share.
WITH source_values AS NOT MATERIALIZED (
    SELECT * EXCLUDE (line_id, extraction_date, file_id) FROM fire_reports
),
source_fields AS NOT MATERIALIZED (
    SELECT column_name AS field_name, row_number() OVER () AS place FROM (DESCRIBE SELECT * FROM fire_reports)
    WHERE column_name NOT IN ('line_id', 'extraction_date', 'file_id')
),
read_lines AS NOT MATERIALIZED (
    SELECT *,
        [CASE WHEN regexp_full_match(t, '[[:space:]]*[+-]?\d+\.?\d*[[:space:]]*')
              THEN TRY_CAST(regexp_extract(t, '[+-]?\d+') AS INTEGER) END
         FOR t IN [fire_year, discovery_doy, cont_doy, stat_cause_code]] AS integers,
        [CASE WHEN regexp_full_match(t, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
               AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
         FOR t IN [latitude, longitude, fire_size, discovery_date, cont_date]] AS numbers,
        [upper(nullif(trim(t, ' '), ''))
         FOR t IN [state, nwcg_reporting_unit_id, fips_code, owner_descr]] AS codes
    FROM fire_reports
),
lines AS NOT MATERIALIZED (
    SELECT * EXCLUDE (integers, numbers, codes),
        integers[1] AS year_no, integers[2] AS start_no, integers[3] AS end_no, integers[4] AS cause_code,
        numbers[1] AS lat, numbers[2] AS lon, CASE WHEN numbers[3] >= 0 THEN numbers[3] END AS known_size,
        numbers[4] AS julian_start, numbers[5] AS julian_end,
        codes[1] AS state_code, codes[2] AS unit_code, codes[4] AS land_owner,
        CASE WHEN length(codes[3]) < 3 THEN lpad(codes[3], 3, '0') ELSE codes[3] END AS county_code,
        CASE WHEN year_no BETWEEN 1 AND 9999 THEN dayofyear(make_date(year_no, 12, 31)) END AS year_days,
        CASE WHEN start_no BETWEEN 1 AND year_days THEN make_date(year_no, 1, 1) + (start_no - 1) END AS start_date,
        CASE WHEN coalesce(cont_doy, '') = '' THEN start_date
             WHEN end_no BETWEEN 1 AND year_days THEN make_date(year_no, 1, 1) + (end_no - 1) END AS end_date,
        coalesce(fod_id <> '' AND fire_year <> '' AND discovery_doy <> '' AND latitude <> '' AND longitude <> '',
                 false) AS complete
    FROM read_lines
),
fires AS NOT MATERIALIZED (
    SELECT * FROM lines WHERE fod_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fod_id ORDER BY extraction_date DESC, line_id DESC) = 1
),
fire_days AS NOT MATERIALIZED (
    SELECT *, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS fire_date FROM fires
),
cleansed AS NOT MATERIALIZED (
    SELECT start_date AS discovery_date, end_date AS cont_date, lat AS latitude, lon AS longitude,
        fod_id, extraction_date, line_id
    FROM lines WHERE complete AND start_date IS NOT NULL AND end_date IS NOT NULL
),
silver AS NOT MATERIALIZED (
    SELECT * EXCLUDE (extraction_date, line_id) FROM cleansed
    QUALIFY row_number() OVER (
        PARTITION BY discovery_date, cont_date, latitude, longitude ORDER BY extraction_date, fod_id) = 1
),
corrections AS NOT MATERIALIZED (
    SELECT * EXCLUDE (extraction_date, line_id) FROM cleansed
    QUALIFY row_number() OVER (PARTITION BY fod_id ORDER BY extraction_date DESC, line_id DESC) = 1
),
unstored AS NOT MATERIALIZED (
    SELECT * FROM silver s ANTI JOIN fire_archive a
        ON s.discovery_date = a.discovery_date AND s.cont_date = a.cont_date
        AND s.latitude IS NOT DISTINCT FROM a.latitude AND s.longitude IS NOT DISTINCT FROM a.longitude
),
located AS NOT MATERIALIZED (
    SELECT * FROM fire_archive WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
archive_days AS NOT MATERIALIZED (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS is_located,
        discovery_date + unnest(range(cont_date - discovery_date + 1))::INTEGER AS fire_date
    FROM fire_archive
),
-- Pairs of rows at most a day and about 2 km of latitude apart, in both directions.
neighbours AS NOT MATERIALIZED (
    SELECT a.fod_id AS fod_id_a, b.fod_id AS fod_id_b, abs(b.shift) AS days,
        2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
    FROM located a JOIN (SELECT *, unnest([-1, 0, 1]) AS shift FROM located) b
        ON a.discovery_date = b.discovery_date + b.shift AND abs(a.latitude - b.latitude) < 0.02
),
daily_records AS NOT MATERIALIZED (
    SELECT * FROM incident_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, incident_id ORDER BY revision DESC) = 1
),
last_records AS NOT MATERIALIZED (
    SELECT * FROM incident_snapshots
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY snapshot_date DESC, revision DESC) = 1
),
feed AS NOT MATERIALIZED (
    SELECT *, coalesce(upper(trim(event_type, ' ')), '') AS kind,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body,
        [CASE WHEN json_type(m) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN m::DOUBLE END
         FOR m IN json_extract(body, ['$.acres', '$.latitude', '$.longitude'])] AS measures
    FROM incident_messages
),
messages AS NOT MATERIALIZED (
    SELECT DISTINCT ON (message_id) * FROM feed
),
file_lines AS NOT MATERIALIZED (
    SELECT file_path, [l FOR l IN regexp_split_to_array(file_text, '\r?\n') IF regexp_matches(l, '[^ \t]')] AS filled
    FROM landing_files
),
-- Line 0 is the header.
delivered_lines AS NOT MATERIALIZED (
    SELECT file_path, line_no::INTEGER AS line_no,
        [nullif(regexp_replace(v, '^"([^"]*)"$', '\1'), '')
         FOR v IN regexp_extract_all(line || chr(9), '("[^"]*"|[^\t]*)\t', 1)] AS vals
    FROM (SELECT file_path, unnest(filled) AS line, generate_subscripts(filled, 1) - 1 AS line_no FROM file_lines)
    WHERE regexp_matches(file_path, '/in/[^/_.][^/]*$')
)
