-- The typed reports that have a valid id and a file day.
-- uses: typed_reports
SELECT * EXCLUDE (raw) FROM typed_reports WHERE mmsi IS NOT NULL AND date IS NOT NULL
