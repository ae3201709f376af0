SELECT line_id, extraction_date, file_id, fod_id,
    CASE WHEN coalesce(fod_id, '') = '' THEN 'missing_fod_id'
         WHEN coalesce(fire_year, '') = '' THEN 'missing_fire_year'
         WHEN coalesce(latitude, '') = '' THEN 'missing_latitude'
         WHEN coalesce(longitude, '') = '' THEN 'missing_longitude'
         WHEN coalesce(discovery_doy, '') = '' THEN 'missing_discovery_doy'
         WHEN start_date IS NULL THEN 'bad_discovery_date'
         ELSE 'bad_cont_date' END AS reason
FROM lines ANTI JOIN cleansed USING (line_id)
