-- All broadcasts of the days on which a tanker covered 50 km.
-- uses: broadcasts, vessel_days
SELECT broadcasts.*
FROM broadcasts
JOIN vessel_days USING (mmsi, date)
WHERE list_has_any(vessel_types, range(80, 90)) AND distance_m >= 50000
