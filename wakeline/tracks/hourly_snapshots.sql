-- Each vessel's latest fix at every full hour, if it is less than six hours old.
-- uses: fixes
SELECT
    snapshot_time, mmsi, timestamp AS fix_time, latitude, longitude, sog, cog, status,
    date_diff('second', timestamp, snapshot_time) AS age_s
FROM (
    SELECT *, date_trunc('hour', timestamp) + to_hours(unnest(range(7))) AS snapshot_time
    FROM fixes
)
WHERE age_s BETWEEN 0 AND 21599
QUALIFY row_number() OVER (PARTITION BY mmsi, snapshot_time ORDER BY age_s) = 1
