-- Broadcasts with a time and a real position; unusable readings are null.
-- uses: broadcasts
SELECT
    mmsi, timestamp, timestamp::DATE AS day, latitude, longitude,
    if(sog >= 0 AND sog < 102.3, sog, NULL) AS sog,
    if(cog >= 0 AND cog < 360, cog, NULL) AS cog,
    status,
    if(isfinite(draft) AND draft > 0, draft, NULL) AS draft
FROM broadcasts
WHERE timestamp IS NOT NULL
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
