-- Each step, whether it is a still leg, and the kinds of the zones around its start.
-- uses: steps, zones_at_fixes
SELECT steps.*, coalesce(is_leg AND sog < 0.5 AND prev.sog < 0.5, false) AS still,
       coalesce(kinds, []) AS kinds
FROM steps
LEFT JOIN (
    SELECT latitude, longitude, list(kind) AS kinds FROM zones_at_fixes GROUP BY ALL
) AS place ON place.latitude = prev.latitude AND place.longitude = prev.longitude
