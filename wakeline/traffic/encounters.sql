-- Pairs of vessels within 500 m at three ticks in a row, outside ports and anchorages.
-- uses: resampled, zone_edges
WITH places AS (FROM resampled),
sheltered AS (
-- insert: zones_at_places
),
at_sea AS (
    FROM resampled ANTI JOIN (FROM sheltered WHERE kind IN ('port', 'anchorage'))
        USING (latitude, longitude)
),
close AS (
    SELECT
        a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, tick,
        haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS apart_m,
        epoch(tick) / 600 - row_number() OVER (PARTITION BY a.mmsi, b.mmsi ORDER BY tick) AS run
    FROM at_sea AS a JOIN at_sea AS b USING (tick)
    WHERE a.mmsi < b.mmsi AND apart_m <= 500
)
SELECT
    mmsi_a, mmsi_b, min(tick) AS start_time, max(tick) AS end_time,
    count(*)::INTEGER AS n_ticks, avg(apart_m) AS mean_distance_m
FROM close
GROUP BY mmsi_a, mmsi_b, run
HAVING n_ticks >= 3
