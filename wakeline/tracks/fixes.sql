-- One usable report per vessel and second.
-- uses: usable_reports
SELECT *
FROM usable_reports
QUALIFY row_number() OVER (
    PARTITION BY mmsi, timestamp ORDER BY latitude, longitude, sog, cog, status, draft
) = 1
