-- The daily archives in each feed's date range.
SELECT
    feed,
    date,
    year(date)::INTEGER AS year,
    if(year(date) < 2025, strftime(date, 'AIS_%Y_%m_%d.zip'),
        strftime(date, 'ais-%Y-%m-%d.csv.zst')) AS file_name,
    concat_ws('/', base_url, year(date), file_name) AS url,
    concat_ws('/', feed, 'raw', year(date), file_name) AS path
FROM (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
    FROM feed_runs
)
