-- The zones that contain the position of each fix.
-- uses: fixes, zone_edges
WITH places AS (FROM fixes)
-- insert: zones_at_places
