-- Runs of fixes in one port that last twenty minutes.
-- uses: steps, zones_at_fixes
WITH placed AS (
    SELECT *, (port = lag(port) OVER (PARTITION BY mmsi ORDER BY timestamp)
        AND step_s <= 21600) IS NOT TRUE AS starts
    FROM steps
    LEFT JOIN (
        SELECT latitude, longitude, min(zone_id) AS port FROM zones_at_fixes
        WHERE kind = 'port' GROUP BY ALL
    ) USING (latitude, longitude)
)
SELECT
    mmsi,
    min(timestamp) AS arrival,
    max(timestamp) AS departure,
    port AS zone_id,
    date_diff('second', arrival, departure) AS duration_s,
    count(*) AS n_fixes,
    any_value(draft ORDER BY timestamp) AS draft_in,
    any_value(draft ORDER BY timestamp DESC) AS draft_out
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mmsi ORDER BY timestamp) AS run
    FROM placed
)
WHERE port IS NOT NULL
GROUP BY mmsi, run, port
HAVING duration_s >= 1200
