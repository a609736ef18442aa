-- The vessels reached from watched ones by encounters in time order.
-- uses: encounters, lookup_matches
WITH RECURSIVE meetings AS (
    SELECT mmsi_a AS mmsi, mmsi_b AS other, start_time FROM encounters
    UNION ALL
    SELECT mmsi_b, mmsi_a, start_time FROM encounters
),
chains (mmsi, met, hops) USING KEY (mmsi, met) AS (
    SELECT DISTINCT mmsi, '-infinity'::TIMESTAMP, 0
    FROM lookup_matches JOIN vessel_lookups USING (lookup_id)
    WHERE search_field = 'mmsi'
    UNION ALL
    SELECT DISTINCT other, start_time, chains.hops + 1
    FROM chains
    JOIN meetings ON meetings.mmsi = chains.mmsi AND start_time >= chains.met
    ANTI JOIN recurring.chains AS known ON known.mmsi = other AND known.met = start_time
)
SELECT mmsi, min(hops) AS hops, nullif(min(met), '-infinity'::TIMESTAMP) AS first_contact
FROM chains
GROUP BY mmsi
