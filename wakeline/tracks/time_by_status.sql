-- Seconds on legs per vessel, day and starting status.
-- uses: steps
SELECT *, duration_s / sum(duration_s) OVER (PARTITION BY mmsi, day) AS share
FROM (
    SELECT
        mmsi,
        part AS day,
        coalesce(prev.status, 15) AS status,
        sum(date_diff('second', greatest(prev.timestamp, part), least(timestamp, part + 1)))::BIGINT
            AS duration_s
    FROM (SELECT *, unnest(list_distinct([prev.day, day])) AS part FROM steps WHERE is_leg)
    GROUP BY 1, 2, 3
    HAVING duration_s > 0
)
