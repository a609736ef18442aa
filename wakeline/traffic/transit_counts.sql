-- Tracks per touched cell. A leg is probed wherever it meets a grid line, and between those places.
-- uses: track_fixes, registry
WITH legs AS (
    SELECT
        mmsi, track_no,
        prev.longitude * 64 AS x1,
        prev.latitude * 64 AS y1,
        (longitude - if(abs(longitude - prev.longitude) > 180, 360 * sign(longitude), 0)) * 64
            AS x2,
        latitude * 64 AS y2,
        list_sort(
            [{'t': 0.0::DOUBLE, 'x': x1, 'y': y1}, {'t': 1.0::DOUBLE, 'x': x2, 'y': y2}]
            || [{'t': (x - x1) / (x2 - x1), 'x': x::DOUBLE,
                'y': y1 + (x - x1) * (y2 - y1) / (x2 - x1)}
                FOR x IN range(floor(least(x1, x2))::BIGINT + 1, ceil(greatest(x1, x2))::BIGINT)]
            || [{'t': (y - y1) / (y2 - y1), 'x': x1 + (y - y1) * (x2 - x1) / (y2 - y1),
                'y': y::DOUBLE}
                FOR y IN range(floor(least(y1, y2))::BIGINT + 1, ceil(greatest(y1, y2))::BIGINT)]
        ) AS marks
    FROM track_fixes
    WHERE is_leg
),
probes AS (
    SELECT mmsi, track_no, unnest(
        [[mark.x, mark.y] FOR mark IN marks]
        || [[(marks[i].x + marks[i + 1].x) / 2, (marks[i].y + marks[i + 1].y) / 2]
            FOR i IN range(1, len(marks))]
    ) AS probe
    FROM legs
)
SELECT
    floor(probe[2])::INTEGER AS cell_row,
    (floor(probe[1])::INTEGER + 540 * 64) % (360 * 64) - 180 * 64 AS cell_col,
    vessel_group,
    count(DISTINCT (mmsi, track_no)) AS n_tracks,
    count(DISTINCT mmsi) AS n_vessels
FROM probes JOIN registry USING (mmsi)
GROUP BY ALL
