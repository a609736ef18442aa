-- Each vessel-day's box and centre, trying every longitude as the west side.
-- uses: fixes
WITH meridians AS (
    SELECT DISTINCT mmsi, day, if(longitude = 180, -180, longitude) AS lon FROM fixes
),
arcs AS (
    SELECT mmsi, day, a.lon AS west, arg_max(b.lon, reach) AS east, max(reach) AS arc
    FROM meridians AS a JOIN meridians AS b USING (mmsi, day),
         LATERAL (SELECT if(b.lon >= a.lon, b.lon - a.lon, 360 - (a.lon - b.lon)) AS reach)
    GROUP BY mmsi, day, a.lon
    QUALIFY row_number() OVER (PARTITION BY mmsi, day ORDER BY arc, west) = 1
),
means AS (
    SELECT
        mmsi, day, count(*) AS n_fixes, min(latitude) AS south, max(latitude) AS north,
        avg(cos(radians(latitude)) * cos(radians(longitude))) AS x,
        avg(cos(radians(latitude)) * sin(radians(longitude))) AS y,
        avg(sin(radians(latitude))) AS z
    FROM fixes
    GROUP BY ALL
)
SELECT
    mmsi, day, n_fixes, south, north, west, east,
    if(sqrt(x * x + y * y + z * z) < 1e-9, NULL, degrees(atan2(z, sqrt(x * x + y * y))))
        AS centre_lat,
    if(centre_lat IS NULL, NULL, degrees(atan2(y, x))) AS centre_lon
FROM means JOIN arcs USING (mmsi, day)
