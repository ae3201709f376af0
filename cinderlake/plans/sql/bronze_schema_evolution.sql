WITH headers AS (
    SELECT file_path, [lower(trim(n, ' ')) FOR n IN vals] AS found FROM delivered_lines WHERE line_no = 0
)
SELECT file_path, line_no,
    vals[list_position(found, 'fod_id')] AS fod_id,
    vals[list_position(found, 'fire_year')] AS fire_year,
    vals[list_position(found, 'discovery_doy')] AS discovery_doy,
    vals[list_position(found, 'cont_doy')] AS cont_doy,
    vals[list_position(found, 'latitude')] AS latitude,
    vals[list_position(found, 'longitude')] AS longitude,
    vals[list_position(found, 'shape')] AS shape,
    vals[list_position(found, 'fuel_type')] AS fuel_type
FROM delivered_lines JOIN headers USING (file_path)
WHERE line_no > 0
