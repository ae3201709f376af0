WITH versions AS (
    SELECT 0 AS run_no, fod_id, NULL::DATE AS extraction_date, NULL::BIGINT AS line_id,
        struct_pack(discovery_date, cont_date, latitude, longitude) AS facts
    FROM fire_archive
    QUALIFY row_number() OVER (PARTITION BY fod_id
        ORDER BY cont_date DESC, discovery_date DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
    UNION ALL
    SELECT CASE WHEN year(extraction_date) < 2022 THEN 1 WHEN year(extraction_date) > 2022 THEN 2 ELSE 3 END AS run_no,
        fod_id, extraction_date, line_id, struct_pack(discovery_date, cont_date, latitude, longitude)
    FROM cleansed
    QUALIFY row_number() OVER (PARTITION BY fod_id, run_no ORDER BY extraction_date DESC, line_id DESC) = 1
), states AS (
    SELECT run.run_no, fod_id, stored.facts, stored.line_id, stored.run_no < run.run_no AS is_stale
    FROM versions run JOIN versions stored USING (fod_id) WHERE stored.run_no <= run.run_no
    QUALIFY row_number() OVER (PARTITION BY fod_id, run.run_no
        ORDER BY stored.extraction_date DESC NULLS LAST, stored.line_id DESC) = 1
)
SELECT run_no, fod_id,
    CASE WHEN row_number() OVER runs = 1 THEN 'inserted' WHEN is_stale THEN 'stale'
         WHEN facts IS DISTINCT FROM lag(facts) OVER runs THEN 'updated' ELSE 'unchanged' END AS outcome,
    facts.*, line_id
FROM states WINDOW runs AS (PARTITION BY fod_id ORDER BY run_no) QUALIFY run_no > 0
