-- Rows with an invalid id, by file and cause.
-- uses: typed_reports
SELECT
    raw.source_file AS source_file,
    CASE
        WHEN regexp_full_match(coalesce(raw.mmsi, ''), ' *') THEN 'missing'
        WHEN regexp_full_match(raw.mmsi, ' *\+?\d+(\.0*)? *') THEN 'too_large'
        WHEN regexp_full_match(raw.mmsi, ' *-\d+(\.\d*)? *') THEN 'negative'
        WHEN regexp_full_match(raw.mmsi, ' *\+?\d+\.\d+ *') THEN 'fractional'
        ELSE 'other'
    END AS reason,
    count(*) AS n_rows,
    count(DISTINCT raw.mmsi) AS n_values
FROM typed_reports
WHERE mmsi IS NULL
GROUP BY ALL
