WITH stored AS (
    SELECT discovery_date, min(extraction_date) AS stored_on FROM cleansed
    GROUP BY discovery_date, cont_date, latitude, longitude
), touched AS (
    SELECT DISTINCT extraction_date, grain, date_trunc(grain, discovery_date) AS folder
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM cleansed)
)
SELECT extraction_date, t.grain, count(DISTINCT folder) AS partitions, count(stored_on) AS rows_read,
    (SELECT count(*) FROM stored WHERE stored_on < extraction_date) AS stored_rows,
    count(stored_on) / nullif((SELECT count(*) FROM stored WHERE stored_on < extraction_date), 0) AS read_share
FROM touched t LEFT JOIN (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM stored) s
    ON s.grain = t.grain AND date_trunc(s.grain, discovery_date) = folder AND stored_on < extraction_date
GROUP BY 1, 2
