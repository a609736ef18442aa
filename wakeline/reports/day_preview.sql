-- The first ten broadcasts of 1 January 2025.
-- uses: broadcasts
SELECT
    row_number() OVER (
        ORDER BY mmsi, timestamp, latitude, longitude, base_date_time, sog, cog, heading,
                 vessel_name, imo, call_sign, vessel_type, status, length, width, draft, cargo,
                 transceiver
    )::INTEGER AS position,
    *
FROM broadcasts
WHERE date = DATE '2025-01-01'
QUALIFY position <= 10
