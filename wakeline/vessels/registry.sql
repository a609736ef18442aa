-- Every vessel's latest non-null identity values.
-- uses: broadcasts
SELECT
    mmsi, vessel_name, imo, call_sign, latest.vessel_type, length, width, transceiver,
    coalesce(vessel_group, 'unknown') AS vessel_group, first_date, last_date, message_count
FROM (
    SELECT
        mmsi,
        any_value(vessel_name ORDER BY timestamp DESC, vessel_name DESC) AS vessel_name,
        any_value(imo ORDER BY timestamp DESC, imo DESC) AS imo,
        any_value(call_sign ORDER BY timestamp DESC, call_sign DESC) AS call_sign,
        any_value(vessel_type ORDER BY timestamp DESC, vessel_type DESC) AS vessel_type,
        any_value(length ORDER BY timestamp DESC, length DESC) AS length,
        any_value(width ORDER BY timestamp DESC, width DESC) AS width,
        any_value(transceiver ORDER BY timestamp DESC, transceiver DESC) AS transceiver,
        min(date) AS first_date,
        max(date) AS last_date,
        count(*) AS message_count
    FROM broadcasts
    GROUP BY mmsi
) AS latest
LEFT JOIN type_codes ON latest.vessel_type = type_codes.vessel_type
