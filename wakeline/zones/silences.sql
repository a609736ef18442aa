-- Steps of more than two hours.
-- uses: steps, zones_at_fixes
SELECT
    mmsi, prev.timestamp AS gap_start, timestamp AS gap_end,
    prev.latitude AS from_lat, prev.longitude AS from_lon, latitude AS to_lat, longitude AS to_lon,
    step_s AS gap_s, step_m AS distance_m,
    EXISTS (
        FROM zones_at_fixes AS zone
        WHERE kind = 'port' AND zone.latitude = steps.prev.latitude
            AND zone.longitude = steps.prev.longitude
    ) AS in_port
FROM steps
WHERE step_s > 7200
