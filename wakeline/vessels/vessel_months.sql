-- The index rolled up to months.
-- uses: vessel_days
SELECT
    mmsi,
    month,
    count(*)::INTEGER AS active_days,
    list_max(map_values(histogram(run)))::INTEGER AS longest_streak,
    sum(message_count)::BIGINT AS message_count,
    sum(distance_m) AS distance_m,
    min(first_timestamp) AS first_timestamp,
    max(last_timestamp) AS last_timestamp,
    min(min_lat) AS min_lat, max(max_lat) AS max_lat, min(min_lon) AS min_lon,
    max(max_lon) AS max_lon,
    max(sog_max) AS sog_max,
    flatten(list(vessel_names)).list_distinct().list_sort() AS vessel_names
FROM (
    SELECT *, date_trunc('month', date)::DATE AS month,
           date - (row_number() OVER (PARTITION BY mmsi ORDER BY date))::INTEGER AS run
    FROM vessel_days
)
GROUP BY mmsi, month
