-- Moving pairs whose closest approach between two ticks is below 300 m.
-- uses: resampled
WITH movers AS (
    SELECT now.*, soon.latitude AS next_lat, soon.longitude AS next_lon
    FROM resampled AS now JOIN resampled AS soon
        ON now.mmsi = soon.mmsi AND soon.tick = now.tick + INTERVAL 600 SECOND
    WHERE haversine_m(now.latitude, now.longitude, soon.latitude, soon.longitude) >= 1000
),
offsets AS (
    SELECT
        a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, tick,
        6371000 * cos(radians((a.latitude + b.latitude) / 2)) AS scale,
        scale * radians((b.longitude - a.longitude + 540) % 360 - 180) AS x,
        6371000 * radians(b.latitude - a.latitude) AS y,
        scale * radians((b.next_lon - a.next_lon + 540) % 360 - 180) - x AS dx,
        6371000 * radians(b.next_lat - a.next_lat) - y AS dy,
        least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy))) AS share
    FROM movers AS a JOIN movers AS b USING (tick)
    WHERE a.mmsi < b.mmsi AND haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) <= 20000
)
SELECT
    mmsi_a, mmsi_b, tick,
    sqrt((x + share * dx) ** 2 + (y + share * dy) ** 2) AS closest_m,
    sqrt(dx * dx + dy * dy) / 600 AS relative_speed_ms
FROM offsets
WHERE relative_speed_ms >= 1 AND closest_m < 300
