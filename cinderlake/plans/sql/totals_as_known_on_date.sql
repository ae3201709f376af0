SELECT known_on, year_no AS fire_year, count(*) AS fires, coalesce(sum(known_size), 0) AS acres
FROM (
    SELECT known_on, year_no, known_size
    FROM lines JOIN (SELECT DISTINCT extraction_date AS known_on FROM fire_reports) ON extraction_date <= known_on
    WHERE fod_id <> ''
    QUALIFY row_number() OVER (PARTITION BY known_on, fod_id ORDER BY extraction_date DESC, line_id DESC) = 1
)
GROUP BY 1, 2
