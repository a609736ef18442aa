-- Fixes followed by over two hours of silence, up to the latest fix of all.
-- uses: steps
SELECT mmsi, timestamp AS last_heard, latitude, longitude, next.timestamp AS resumed_at
FROM steps
WHERE date_diff('second', timestamp,
    coalesce(next.timestamp, (SELECT max(timestamp) FROM steps))) > 7200
