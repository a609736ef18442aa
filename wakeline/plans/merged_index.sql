-- The index once the reissued days have replaced the stored ones.
-- uses: typed_reports, typed_reissue
WITH broadcasts AS (
    SELECT * EXCLUDE (raw)
    FROM (FROM typed_reissue UNION ALL FROM typed_reports ANTI JOIN typed_reissue USING (date))
    WHERE mmsi IS NOT NULL AND date IS NOT NULL
),
segments AS (
-- insert: segments
)
SELECT
    mmsi, date, vessel_names, message_count, first_timestamp, last_timestamp, distance_m,
    message_count AS n_broadcasts
FROM (
-- insert: vessel_days
)
