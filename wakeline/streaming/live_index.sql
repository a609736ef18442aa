-- The main columns of the index over all reports.
-- uses: vessel_days
SELECT
    mmsi, date, vessel_names, message_count, first_timestamp, last_timestamp,
    centroid_lat, centroid_lon, distance_m, max_inter_msg_speed_ms, status_codes
FROM vessel_days
