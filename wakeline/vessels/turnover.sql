-- Active, new, returned and gone vessels for every calendar day.
-- uses: broadcasts
WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM broadcasts
),
vessels AS (SELECT mmsi, list(DISTINCT date) AS dates FROM broadcasts GROUP BY mmsi)
SELECT
    date,
    count(*) FILTER (date IN dates) AS n_active,
    count(*) FILTER (date = list_min(dates)) AS n_new,
    count(*) FILTER (date IN dates AND date > list_min(dates) AND date - 1 NOT IN dates)
        AS n_returned,
    count(*) FILTER (date - 1 IN dates AND date NOT IN dates) AS n_gone,
    count(*) FILTER (list_has_any(dates, [date - back::INTEGER FOR back IN range(7)]))
        AS n_active_7d
FROM calendar, vessels
GROUP BY date
