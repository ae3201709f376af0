WITH earlier AS (
    SELECT * REPLACE (
        (SELECT min(s.snapshot_date) FROM incident_snapshots s WHERE s.snapshot_date > r.snapshot_date)
        AS snapshot_date)
    FROM daily_records r
)
SELECT snapshot_date, incident_id,
    CASE WHEN b.revision IS NULL THEN 'added' WHEN a.revision IS NULL THEN 'removed'
         WHEN b.cont_date IS NULL AND a.cont_date IS NOT NULL THEN 'closed'
         WHEN a.cont_date IS DISTINCT FROM b.cont_date OR a.acres IS DISTINCT FROM b.acres
           OR a.percent_contained IS DISTINCT FROM b.percent_contained THEN 'changed' END AS change_type,
    b.acres AS acres_before, a.acres AS acres_after
FROM daily_records a FULL JOIN earlier b USING (snapshot_date, incident_id)
WHERE change_type IS NOT NULL AND snapshot_date IS NOT NULL
