WITH gold AS (
    SELECT fod_id, cont_date, fire_date FROM archive_days
    UNION ALL SELECT fod_id, cont_date, NULL FROM fire_archive WHERE cont_date < discovery_date
)
SELECT reading_no::INTEGER AS reading_no, fire_date, count(*) AS gold_rows, count(DISTINCT fod_id) AS fire_ids
FROM (SELECT *, unnest(range(1 + day(cont_date) % 4, 6)) AS reading_no FROM gold)
GROUP BY ALL
