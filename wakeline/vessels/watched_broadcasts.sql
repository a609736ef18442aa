-- All broadcasts of the vessel-days that lookups find.
-- uses: broadcasts, lookup_matches
SELECT *
FROM broadcasts
JOIN (SELECT mmsi, date, count(DISTINCT lookup_id) AS n_lookups FROM lookup_matches GROUP BY ALL)
    USING (mmsi, date)
