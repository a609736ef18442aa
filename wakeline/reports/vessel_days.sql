-- The index, apart from its count of H3 cells, which plain SQL cannot give.
-- uses: broadcasts, segments
SELECT *
FROM (
    SELECT
        mmsi,
        date,
        list(vessel_name).list_distinct().list_sort() AS vessel_names,
        list(imo).list_distinct().list_sort() AS imos,
        list(call_sign).list_distinct().list_sort() AS call_signs,
        list(vessel_type).list_distinct().list_sort() AS vessel_types,
        list(cargo).list_distinct().list_sort() AS cargos,
        list(length).list_distinct().list_sort() AS lengths,
        list(width).list_distinct().list_sort() AS widths,
        list(draft).list_distinct().list_sort() AS drafts,
        list(transceiver).list_distinct().list_sort() AS transceiver_classes,
        list(status).list_distinct().list_sort() AS status_codes,
        count(*) AS message_count,
        min(timestamp) AS first_timestamp,
        max(timestamp) AS last_timestamp,
        date_diff('second', first_timestamp, last_timestamp)::DOUBLE AS duration_s,
        avg(latitude) AS centroid_lat, min(latitude) AS min_lat, max(latitude) AS max_lat,
        avg(longitude) AS centroid_lon, min(longitude) AS min_lon, max(longitude) AS max_lon,
        avg(sog) AS sog_mean, min(sog) AS sog_min, max(sog) AS sog_max
    FROM broadcasts
    GROUP BY mmsi, date
)
JOIN (
    SELECT mmsi, date, sum(dist_m) AS distance_m,
           max(dist_m / dt_s) FILTER (dt_s > 0) AS max_inter_msg_speed_ms
    FROM segments
    GROUP BY mmsi, date
) USING (mmsi, date)
