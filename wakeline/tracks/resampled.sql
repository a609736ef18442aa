-- Positions at every tenth minute that falls on a fix or inside a leg.
-- uses: steps
WITH inside_legs AS (
    SELECT
        *,
        (tick_s - epoch(prev.timestamp)) / step_s AS share,
        longitude - prev.longitude AS change,
        prev.longitude + share * (change - 360 * sign(change) * (abs(change) > 180)::INTEGER) AS lon
    FROM (
        SELECT *, 600 * unnest(range(
            floor(epoch(prev.timestamp) / 600)::BIGINT + 1, ceil(epoch(timestamp) / 600)::BIGINT
        )) AS tick_s
        FROM steps
        WHERE is_leg
    )
)
SELECT mmsi, timestamp AS tick, latitude, longitude, false AS interpolated
FROM steps
WHERE epoch(timestamp) % 600 = 0
UNION ALL
SELECT
    mmsi,
    make_timestamp(tick_s * 1000000),
    prev.latitude + share * (latitude - prev.latitude),
    CASE WHEN lon >= 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END,
    true
FROM inside_legs
