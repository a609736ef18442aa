-- Reports and vessels per hour and one-degree square.
-- uses: usable_reports
SELECT
    date_trunc('hour', timestamp) AS hour_start,
    floor(latitude)::INTEGER AS cell_row,
    floor(longitude)::INTEGER AS cell_col,
    count(*) AS n_reports,
    count(DISTINCT mmsi) AS n_vessels,
    max(sog) AS sog_max
FROM usable_reports
GROUP BY ALL
