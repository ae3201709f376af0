WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT fod_id_a, fod_id_b FROM neighbours WHERE km <= 2
), reached(fod_id, other) AS (
    SELECT * FROM links
    UNION
    SELECT fod_id, fod_id_b FROM reached JOIN links ON other = fod_id_a
)
SELECT fod_id, min(other) AS episode_id, count(*) AS episode_fires
FROM reached
GROUP BY 1
