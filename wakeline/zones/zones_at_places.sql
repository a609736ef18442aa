-- The zones that contain each position of a table `places`, which the including statement defines.
SELECT latitude, longitude, zone_id, kind
FROM (
    SELECT
        latitude, longitude, zone_id, kind, ring_no,
        count(*) FILTER (
            (y1 > latitude) <> (y2 > latitude)
                AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
        ) % 2 = 1 AS inside,
        bool_or(
            (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
            AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
        ) AS on_ring
    FROM (SELECT DISTINCT latitude, longitude FROM places)
    JOIN zone_edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
)
GROUP BY ALL
HAVING bool_or(on_ring) OR bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1)
