-- Fixes and vessels per zone and day.
-- uses: fixes, zones_at_fixes
SELECT zone_id, day, kind, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels,
    avg(sog) AS sog_mean
FROM fixes JOIN zones_at_fixes USING (latitude, longitude)
GROUP BY ALL
