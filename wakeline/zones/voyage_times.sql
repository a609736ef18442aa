-- Each voyage's distances, and its time by what the vessel was doing.
-- uses: voyages, resting_steps
SELECT
    * EXCLUDE (a, b, distance_m, sailing_s, anchorage_s, stopped_s, unobserved_s),
    haversine_m(a.latitude, a.longitude, b.latitude, b.longitude) AS direct_m,
    distance_m, sailing_s, anchorage_s, stopped_s, unobserved_s
FROM (
    SELECT
        mmsi, departure, arrival, from_zone, to_zone, voyages.draft,
        arg_min(prev, timestamp) AS a,
        arg_max({latitude: latitude, longitude: longitude}, timestamp) AS b,
        sum(if(is_leg, step_m, 0)) AS distance_m,
        sum(if(is_leg AND NOT still, step_s, 0))::BIGINT AS sailing_s,
        sum(if(still AND 'anchorage' IN kinds, step_s, 0))::BIGINT AS anchorage_s,
        sum(if(still AND 'anchorage' NOT IN kinds, step_s, 0))::BIGINT AS stopped_s,
        sum(if(is_leg, 0, step_s))::BIGINT AS unobserved_s
    FROM voyages
    JOIN resting_steps USING (mmsi)
    WHERE timestamp > departure AND timestamp <= arrival
    GROUP BY ALL
)
