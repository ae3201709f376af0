SELECT fod_id, year_no AS fire_year, known_size AS acres, u.unit_id, u.unit_name, u.agency,
    p.unit_name AS parent_unit_name, county_name
FROM fires
LEFT JOIN reporting_units u ON u.unit_id = unit_code
LEFT JOIN reporting_units p ON p.unit_id = u.parent_unit_id
LEFT JOIN counties c ON c.state = state_code AND c.fips_code = county_code
