-- Each fix with its neighbours, as the structs `prev` and `next`, and the step that ends at it.
-- uses: fixes
SELECT
    *,
    date_diff('second', prev.timestamp, timestamp) AS step_s,
    haversine_m(prev.latitude, prev.longitude, latitude, longitude) AS step_m,
    coalesce(step_s <= 1800 AND step_m <= 50 * step_s, false) AS is_leg
FROM (
    SELECT *, lag(fix) OVER in_time AS prev, lead(fix) OVER in_time AS next
    FROM fixes AS fix
    WINDOW in_time AS (PARTITION BY mmsi ORDER BY timestamp)
)
