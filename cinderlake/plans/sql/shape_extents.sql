WITH listed AS (
    SELECT fod_id, shape, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS num, num || ' ' || num AS vertex,
        [[TRY_CAST(n AS DOUBLE) FOR n IN string_split(v, ' ')]
         FOR v IN string_split(regexp_extract(shape, '\(+([^)]*)', 1), ', ')] AS vertices
    FROM fires
), kinds AS (
    SELECT fod_id,
        CASE WHEN coalesce(shape, '') = '' THEN 'missing'
             WHEN len([v FOR v IN vertices IF abs(v[1]) <= 180 AND abs(v[2]) <= 90]) < len(vertices) THEN 'invalid'
             WHEN regexp_full_match(shape, 'POINT \(' || vertex || '\)') THEN 'point'
             WHEN regexp_full_match(shape, 'POLYGON \(\(' || vertex || '(, ' || vertex || '){3,}\)\)')
                  AND vertices[1] = vertices[-1] THEN 'polygon'
             ELSE 'invalid' END AS shape_kind,
        if(shape_kind IN ('point', 'polygon'), vertices, NULL) AS valid
    FROM listed
)
SELECT fod_id, shape_kind, len(valid)::INTEGER AS vertex_count,
    list_min([v[2] FOR v IN valid]) AS south, list_max([v[2] FOR v IN valid]) AS north,
    list_min([v[1] FOR v IN valid]) AS west, list_max([v[1] FOR v IN valid]) AS east
FROM kinds
