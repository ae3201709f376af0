WITH calendar AS (
    SELECT min(fire_date) + unnest(range(max(fire_date) - min(fire_date) + 1))::INTEGER AS fire_date FROM archive_days
), burning AS (
    SELECT DISTINCT fod_id, fire_date AS burnt_on FROM archive_days
)
SELECT fire_date, count(*) FILTER (burnt_on = fire_date) AS active_fires,
    count(fod_id) / 7 AS week_mean, count(DISTINCT fod_id) AS week_fires
FROM calendar LEFT JOIN burning ON burnt_on BETWEEN fire_date - 6 AND fire_date
GROUP BY 1
