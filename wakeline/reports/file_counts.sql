-- Rows read, kept and dropped per source file.
-- uses: typed_reports
SELECT
    raw.source_file AS source_file,
    date,
    count(*) AS n_raw,
    count(mmsi) AS n_clean,
    count(*) - count(mmsi) AS n_dropped,
    count(DISTINCT mmsi) AS n_mmsi,
    count(mmsi) FILTER (raw.base_date_time IS NOT NULL AND timestamp IS NULL) AS n_bad_time
FROM typed_reports
GROUP BY ALL
