-- The edges of every zone whose rings are all closed and complete.
SELECT zone_id, kind, ring_no, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2,
    ring[i + 1].lat AS y2
FROM (
    SELECT *, unnest(range(1, len(ring))) AS i
    FROM (
        SELECT *
        FROM (
            SELECT zone_id, kind, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
            FROM sea_zones
        )
        QUALIFY bool_and(coalesce(
            ring[1] = ring[-1]
                AND list_count([point.lon + point.lat FOR point IN ring]) = len(ring), false
        )) OVER (PARTITION BY zone_id)
    )
)
