-- Runs of days on which a vessel's commonest value of a field stays the same.
-- uses: identity_values
WITH daily AS (
    SELECT mmsi, field, date, value
    FROM identity_values
    GROUP BY mmsi, field, date, value
    QUALIFY row_number() OVER (PARTITION BY mmsi, field, date ORDER BY count(*) DESC, value) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi, field ORDER BY date)
            - row_number() OVER (PARTITION BY mmsi, field, value ORDER BY date) AS run
    FROM daily
)
SELECT
    mmsi, field, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY mmsi, field ORDER BY min(date)) AS valid_to,
    value, count(*)::INTEGER AS n_days
FROM runs
GROUP BY mmsi, field, value, run
