SELECT date_trunc('month', discovery_date)::DATE AS discovery_month, count(*) AS row_count,
    count(DISTINCT discovery_date) AS distinct_dates, count(DISTINCT fod_id) AS fire_ids,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS null_coordinates
FROM fire_archive
GROUP BY 1
