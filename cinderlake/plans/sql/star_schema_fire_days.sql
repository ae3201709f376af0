SELECT year(fire_date)::INTEGER AS calendar_year, quarter(fire_date)::INTEGER AS calendar_quarter,
    coalesce(upper(nullif(trim(stat_cause_descr, ' '), '')), 'UNKNOWN') AS cause,
    coalesce(land_owner, 'UNKNOWN') AS land_owner, count(*) AS fire_days, count(DISTINCT fod_id) AS fires
FROM fire_days
GROUP BY 1, 2, 3, 4
