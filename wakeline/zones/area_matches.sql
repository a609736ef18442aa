-- The vessels inside each requested box during its period.
-- uses: fixes
SELECT area_id, mmsi, count(*) AS n_fixes, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM fixes JOIN area_lookups ON latitude BETWEEN south AND north
WHERE if(west > east, longitude >= west OR longitude <= east, longitude BETWEEN west AND east)
  AND (start_time IS NULL OR epoch_us(start_time) <= epoch_us(timestamp))
  AND (end_time IS NULL OR epoch_us(timestamp) < epoch_us(end_time))
GROUP BY ALL
