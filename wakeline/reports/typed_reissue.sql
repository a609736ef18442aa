-- The reissued reports, typed like the first delivery.
WITH raw_reports AS (SELECT * FROM reissued_reports)
SELECT * FROM (
-- insert: typed_reports
)
