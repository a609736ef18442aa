-- Legs above a zone's limit, per zone and vessel.
-- uses: steps, zones_at_fixes
SELECT
    zone_id,
    mmsi,
    count(*) FILTER (breach) AS n_breaches,
    sum(step_m) FILTER (breach) AS breach_m,
    sum(step_m) AS distance_m,
    max(greatest(sog, prev.sog)) FILTER (breach) AS sog_max,
    min(prev.timestamp) FILTER (breach) AS first_breach
FROM (
    SELECT steps.*, at_end.zone_id, sog > speed_limit_kn AND prev.sog > speed_limit_kn AS breach
    FROM steps
    JOIN zones_at_fixes AS at_end USING (latitude, longitude)
    JOIN sea_zones USING (zone_id)
    JOIN zones_at_fixes AS at_start
      ON at_start.zone_id = at_end.zone_id
     AND at_start.latitude = prev.latitude AND at_start.longitude = prev.longitude
    WHERE is_leg
)
GROUP BY ALL
HAVING n_breaches > 0
