-- Port use per day; the peak falls on some call's first instant within the day.
-- uses: calls
WITH stays AS (
    SELECT *, greatest(arrival, day) AS first_instant
    FROM (
        SELECT *,
               unnest(generate_series(arrival::DATE, departure::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM calls
    )
)
SELECT
    zone_id,
    day,
    count(*) FILTER (arrival::DATE = day) AS n_arrivals,
    count(*) FILTER (departure::DATE = day) AS n_departures,
    max((
        SELECT count(*) FROM calls
        WHERE calls.zone_id = stays.zone_id
          AND first_instant BETWEEN calls.arrival AND calls.departure
    )) AS peak_vessels,
    sum(date_diff('second', first_instant, least(departure, day + 1)))::BIGINT AS vessel_seconds
FROM stays
GROUP BY zone_id, day
