-- The ten longest plausible days per date and group.
-- uses: vessel_days, registry
SELECT
    date,
    vessel_group,
    row_number() OVER (
        PARTITION BY date, vessel_group ORDER BY round(distance_m) DESC, mmsi
    )::INTEGER AS place,
    mmsi, distance_m, vessel_days.message_count
FROM vessel_days JOIN registry USING (mmsi)
WHERE max_inter_msg_speed_ms <= 50 AND isfinite(distance_m) AND distance_m > 0
QUALIFY place <= 10
