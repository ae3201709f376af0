WITH old AS (
    SELECT fod_id AS fire_id, fire_date FROM archive_days SEMI JOIN corrections USING (fod_id)
), new AS (
    SELECT fod_id AS fire_id, discovery_date + unnest(range(cont_date - discovery_date + 1))::INTEGER AS fire_date
    FROM corrections
)
SELECT *, 'added' AS outcome FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT *, 'removed' FROM (FROM old EXCEPT FROM new)
