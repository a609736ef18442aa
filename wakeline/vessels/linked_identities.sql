-- Ids joined by chains of shared sound IMO numbers or call signs.
-- uses: broadcasts, identity_values
WITH RECURSIVE claims AS (
    SELECT DISTINCT mmsi, field, value
    FROM identity_values
    WHERE mmsi <> 0 AND (field = 'call_sign' OR field = 'imo' AND sound)
),
links AS (
    SELECT a.mmsi AS here, b.mmsi AS there FROM claims AS a
    JOIN claims AS b USING (field, value)
),
reach AS (
    SELECT mmsi, mmsi AS here FROM broadcasts
    UNION
    SELECT mmsi, there FROM reach JOIN links USING (here)
)
SELECT mmsi, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY mmsi
