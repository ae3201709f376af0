SELECT fire_date, count(*) AS fire_rows, count(DISTINCT fod_id) AS active_fires
FROM (SELECT fod_id, discovery_date + unnest(range(cont_date - discovery_date + 1))::INTEGER AS fire_date FROM silver)
GROUP BY 1
