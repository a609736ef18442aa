-- Runs of still legs that last half an hour.
-- uses: steps
SELECT
    mmsi,
    min(timestamp) AS start_time,
    max(timestamp) AS end_time,
    date_diff('second', start_time, end_time) AS duration_s,
    count(*) AS n_fixes,
    list(latitude ORDER BY timestamp)[(count(*) + 1) // 2] AS latitude,
    list(longitude ORDER BY timestamp)[(count(*) + 1) // 2] AS longitude
FROM (
    SELECT *, count(*) FILTER ((is_leg AND sog < 0.5 AND prev.sog < 0.5) IS NOT TRUE)
                  OVER (PARTITION BY mmsi ORDER BY timestamp) AS run
    FROM steps
)
GROUP BY mmsi, run
HAVING duration_s >= 1800
