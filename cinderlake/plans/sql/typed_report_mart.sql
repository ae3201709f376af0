WITH timed AS (
    SELECT *, [
        CASE WHEN floor(t.julian - 2440587.5) BETWEEN -719162 AND 2932896 THEN
            to_timestamp(floor(t.julian - 2440587.5) * 86400 + if(regexp_full_match(t.clock, '([01]\d|2[0-3])[0-5]\d'),
                t.clock[:2]::INTEGER * 3600 + t.clock[3:]::INTEGER * 60, 0))
        END
        FOR t IN [{julian: julian_start, clock: discovery_time}, {julian: julian_end, clock: cont_time}]] AS times
    FROM fires
)
SELECT fod_id, times[1] AS discovered_at, times[2] AS contained_at, year_no AS fire_year, cause_code,
    known_size AS acres,
    if(abs(lat) <= 90 AND abs(lon) <= 180, lat, NULL) AS latitude,
    if(abs(lat) <= 90 AND abs(lon) <= 180, lon, NULL) AS longitude,
    state_code AS state, upper(nullif(trim(fire_name, ' '), '')) AS fire_name
FROM timed
