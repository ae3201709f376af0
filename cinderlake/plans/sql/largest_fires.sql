SELECT state_code AS state, year_no AS fire_year,
    (row_number() OVER (PARTITION BY state_code, year_no ORDER BY known_size DESC, fod_id))::INTEGER AS size_rank,
    fod_id, fire_name, known_size AS acres
FROM fires
WHERE known_size IS NOT NULL AND year_no IS NOT NULL AND state_code IS NOT NULL
QUALIFY size_rank <= 10
