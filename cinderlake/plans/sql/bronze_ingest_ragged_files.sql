SELECT vals[1] AS objectid, vals[2] AS fod_id, vals[3] AS fpa_id, vals[4] AS source_system_type,
    vals[5] AS source_system, vals[6] AS nwcg_reporting_agency, vals[7] AS nwcg_reporting_unit_id,
    vals[8] AS nwcg_reporting_unit_name, vals[9] AS source_reporting_unit,
    vals[10] AS source_reporting_unit_name, vals[11] AS local_fire_report_id, vals[12] AS local_incident_id,
    vals[13] AS fire_code, vals[14] AS fire_name, vals[15] AS ics_209_incident_number, vals[16] AS ics_209_name,
    vals[17] AS mtbs_id, vals[18] AS mtbs_fire_name, vals[19] AS complex_name, vals[20] AS fire_year,
    vals[21] AS discovery_date, vals[22] AS discovery_doy, vals[23] AS discovery_time,
    vals[24] AS stat_cause_code, vals[25] AS stat_cause_descr, vals[26] AS cont_date, vals[27] AS cont_doy,
    vals[28] AS cont_time, vals[29] AS fire_size, vals[30] AS fire_size_class, vals[31] AS latitude,
    vals[32] AS longitude, vals[33] AS owner_code, vals[34] AS owner_descr, vals[35] AS state,
    vals[36] AS county, vals[37] AS fips_code, vals[38] AS fips_name, vals[39] AS shape,
    string_split(file_path, '/')[-3] AS extraction_date, file_path
FROM delivered_lines
WHERE line_no > 0 AND regexp_matches(file_path, '/[^/]+/in/[^/]+$')
