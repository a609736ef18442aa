-- Fixes impossibly far from two neighbours that agree with each other.
-- uses: steps
SELECT
    mmsi, timestamp, latitude, longitude,
    step_m / step_s AS speed_in_ms,
    haversine_m(latitude, longitude, next.latitude, next.longitude)
        / date_diff('second', timestamp, next.timestamp) AS speed_out_ms
FROM steps
WHERE speed_in_ms > 50 AND speed_out_ms > 50
  AND haversine_m(prev.latitude, prev.longitude, next.latitude, next.longitude)
        / date_diff('second', prev.timestamp, next.timestamp) <= 50
