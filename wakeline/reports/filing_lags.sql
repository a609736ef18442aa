-- Reports by the days between their own time and their file.
-- uses: broadcasts
SELECT
    date,
    (date - timestamp::DATE)::INTEGER AS lag_days,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels,
    count(*) FILTER (n_dates > 1) AS n_also_elsewhere
FROM broadcasts
JOIN (SELECT mmsi, timestamp, count(DISTINCT date) AS n_dates FROM broadcasts GROUP BY ALL)
    USING (mmsi, timestamp)
GROUP BY ALL
