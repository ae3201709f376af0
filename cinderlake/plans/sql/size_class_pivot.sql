SELECT land_owner, year_no AS fire_year,
    count(*) FILTER (letter = 'A') AS class_a, count(*) FILTER (letter = 'B') AS class_b,
    count(*) FILTER (letter = 'C') AS class_c, count(*) FILTER (letter = 'D') AS class_d,
    count(*) FILTER (letter = 'E') AS class_e, count(*) FILTER (letter = 'F') AS class_f,
    count(*) FILTER (letter = 'G') AS class_g, count(*) FILTER (NOT regexp_full_match(letter, '[A-G]')) AS class_other
FROM (SELECT *, coalesce(upper(trim(fire_size_class, ' ')), '') AS letter FROM fires)
GROUP BY 1, 2
