-- Consecutive calls at different ports, at most three days apart.
-- uses: calls
SELECT *, date_diff('second', departure, arrival) AS passage_s
FROM (
    SELECT mmsi, zone_id AS from_zone, lead(zone_id) OVER in_time AS to_zone, departure,
           lead(calls.arrival) OVER in_time AS arrival, draft_out AS draft
    FROM calls
    WINDOW in_time AS (PARTITION BY mmsi ORDER BY calls.arrival)
)
WHERE from_zone <> to_zone AND passage_s <= 259200
