WITH refused AS (
    SELECT *,
        [CASE WHEN floor(j - 2440587.5) BETWEEN -719162 AND 2932896
              THEN DATE '1970-01-01' + floor(j - 2440587.5)::INTEGER END FOR j IN [julian_start, julian_end]] AS julian,
        [TRY_CAST(t AS DOUBLE) FOR t IN string_split(regexp_extract(shape, '^POINT \(([^ ]+ [^ ]+)\)$', 1), ' ')
         IF regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(t AS DOUBLE))] AS point
    FROM lines WHERE NOT complete OR start_date IS NULL OR end_date IS NULL
), started AS (
    SELECT *, coalesce(start_date, julian[1]) AS new_start, dayofyear(make_date(year(new_start), 12, 31)) AS last_no,
        if(end_no BETWEEN 1 AND last_no, end_no, dayofyear(julian[2]))::INTEGER AS new_end_no
    FROM refused
), recovered AS (
    SELECT line_id, fod_id, extraction_date, new_start AS discovery_date,
        if(coalesce(cont_doy, '') = '', new_start, make_date(year(new_start), 1, 1) + (new_end_no - 1)) AS cont_date,
        if(latitude != '', lat, point[2]) AS latitude, if(longitude != '', lon, point[1]) AS longitude
    FROM started
    WHERE fod_id != '' AND new_start IS NOT NULL AND (coalesce(cont_doy, '') = '' OR new_end_no <= last_no)
        AND (len(point) = 2 OR started.latitude != '' AND started.longitude != '')
), inserted AS (
    SELECT line_id FROM recovered r ANTI JOIN silver s
        ON r.discovery_date = s.discovery_date AND r.cont_date = s.cont_date
        AND r.latitude IS NOT DISTINCT FROM s.latitude AND r.longitude IS NOT DISTINCT FROM s.longitude
    QUALIFY row_number() OVER (
        PARTITION BY discovery_date, cont_date, latitude, longitude ORDER BY extraction_date, fod_id, line_id) = 1
)
SELECT line_id, refused.fod_id,
    CASE WHEN r.discovery_date IS NULL THEN 'refused'
         WHEN line_id IN (SELECT line_id FROM inserted) THEN 'inserted' ELSE 'duplicate' END AS outcome,
    r.discovery_date, r.cont_date, r.latitude, r.longitude
FROM refused LEFT JOIN recovered r USING (line_id)
