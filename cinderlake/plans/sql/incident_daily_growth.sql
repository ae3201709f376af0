WITH days AS (
    SELECT incident_id, first + unnest(range(last - first + 1))::INTEGER AS snapshot_date
    FROM (SELECT incident_id, min(snapshot_date) AS first, max(snapshot_date) AS last FROM daily_records GROUP BY 1)
), filled AS (
    SELECT incident_id, snapshot_date AS report_date, revision IS NULL AS carried,
        arg_max(if(revision IS NULL, NULL, cont_date IS NULL), snapshot_date) OVER so_far AS is_open,
        arg_max(acres, snapshot_date) OVER so_far AS acres,
        arg_max(percent_contained, snapshot_date) OVER so_far AS percent_contained
    FROM days LEFT JOIN daily_records USING (incident_id, snapshot_date)
    WINDOW so_far AS (PARTITION BY incident_id ORDER BY snapshot_date)
)
SELECT *, acres - lag(acres) OVER (PARTITION BY incident_id ORDER BY report_date) AS growth_acres FROM filled
