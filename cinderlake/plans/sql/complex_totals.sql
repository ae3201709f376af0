SELECT regexp_replace(upper(trim(complex_name, ' ')), ' +', ' ', 'g') AS complex_name, year_no AS fire_year,
    count(*) AS fires, coalesce(sum(known_size), 0) AS acres,
    coalesce(string_agg(DISTINCT state_code, ',' ORDER BY state_code), '') AS states,
    first(fod_id ORDER BY known_size DESC NULLS LAST, fod_id) AS largest_fod_id
FROM fires WHERE trim(complex_name, ' ') <> ''
GROUP BY 1, 2
