SELECT grouping(year_no, state_code, cause_code)::INTEGER AS rolled_up, year_no AS fire_year, state_code AS state,
    cause_code, count(*) AS fires, coalesce(sum(known_size), 0) AS acres, max(known_size) AS largest_acres
FROM fires
GROUP BY CUBE (year_no, state_code, cause_code) HAVING count(*) > 0
