-- Each broadcast with the one before it in its vessel-day.
-- uses: broadcasts
SELECT
    *,
    if(latitude IS NULL OR prev_lat IS NULL, 0,
        haversine_m(prev_lat, prev_lon, latitude, longitude)) AS dist_m,
    if(prev_ts IS NULL, 0, date_diff('second', prev_ts, timestamp))::DOUBLE AS dt_s
FROM (
    SELECT
        mmsi, date, row_number() OVER in_order AS seq, timestamp, latitude, longitude,
        unnest(lag({'prev_ts': timestamp, 'prev_lat': latitude, 'prev_lon': longitude})
            OVER in_order)
    FROM broadcasts
    WINDOW in_order AS (PARTITION BY mmsi, date ORDER BY timestamp, latitude, longitude)
)
