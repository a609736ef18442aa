-- Each stop with the port whose marker is nearest.
-- uses: stops
SELECT
    mmsi, start_time, duration_s, zone_id, zone_name,
    haversine_m(latitude, longitude, ref_lat, ref_lon) AS distance_m
FROM stops LEFT JOIN sea_zones ON kind = 'port'
QUALIFY row_number() OVER (PARTITION BY mmsi, start_time ORDER BY distance_m, zone_id) = 1
