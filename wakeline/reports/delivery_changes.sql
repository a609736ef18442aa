-- The vessel-days that differ between the stored and the reissued reports.
-- uses: broadcasts, typed_reissue
WITH before AS (SELECT * FROM broadcasts WHERE date IN (SELECT date FROM typed_reissue)),
after AS (SELECT * EXCLUDE (raw) FROM typed_reissue WHERE mmsi IS NOT NULL AND date IS NOT NULL),
counted AS (
    SELECT
        mmsi,
        date,
        count(*) FILTER (side = 'old') AS n_old,
        count(*) FILTER (side = 'new') AS n_new,
        count(*) FILTER (side = 'added') AS rows_added,
        count(*) FILTER (side = 'removed') AS rows_removed
    FROM (
        SELECT mmsi, date, 'old' AS side FROM before
        UNION ALL SELECT mmsi, date, 'new' FROM after
        UNION ALL SELECT mmsi, date, 'added' FROM (FROM after EXCEPT ALL FROM before)
        UNION ALL SELECT mmsi, date, 'removed' FROM (FROM before EXCEPT ALL FROM after)
    )
    GROUP BY ALL
)
SELECT
    mmsi, date,
    CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change,
    n_old, n_new, rows_added, rows_removed
FROM counted
WHERE rows_added + rows_removed > 0
