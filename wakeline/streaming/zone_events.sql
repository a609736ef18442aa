-- Entries into and exits from zones.
-- uses: steps, zones_at_fixes
WITH now_in AS (
    SELECT mmsi, zone_id, timestamp, latitude, longitude FROM steps
    JOIN zones_at_fixes USING (latitude, longitude)
),
was_in AS (
    SELECT mmsi, zone_id, timestamp, steps.latitude, steps.longitude
    FROM steps JOIN zones_at_fixes AS zone
        ON zone.latitude = prev.latitude AND zone.longitude = prev.longitude
)
SELECT mmsi, zone_id, timestamp, 'enter' AS event, latitude, longitude
FROM (FROM now_in EXCEPT FROM was_in)
UNION ALL
SELECT mmsi, zone_id, timestamp, 'exit', latitude, longitude FROM (FROM was_in EXCEPT FROM now_in)
