-- Density clusters of the stops outside ports.
-- uses: stops, zones_at_fixes
WITH RECURSIVE offshore AS (
    SELECT *, row_number() OVER (ORDER BY mmsi, start_time) AS id
    FROM stops ANTI JOIN (FROM zones_at_fixes WHERE kind = 'port') USING (latitude, longitude)
),
near AS (
    SELECT a.id, b.id AS other
    FROM offshore AS a JOIN offshore AS b
        ON haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) <= 1000
),
core AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 4),
reach AS (
    SELECT id AS label, id FROM core
    UNION
    SELECT label, other FROM reach JOIN core USING (id) JOIN near USING (id)
)
SELECT
    stop.mmsi, stop.start_time, stop.latitude, stop.longitude,
    CASE
        WHEN stop.id IN (FROM core) THEN 'core'
        WHEN label IS NOT NULL THEN 'border'
        ELSE 'noise'
    END AS role,
    namesake.mmsi AS cluster_mmsi,
    namesake.start_time AS cluster_start
FROM offshore AS stop
LEFT JOIN (SELECT id, min(label) AS label FROM reach GROUP BY id) USING (id)
LEFT JOIN offshore AS namesake ON namesake.id = label
