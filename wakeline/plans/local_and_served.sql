-- Each wanted archive with its local bytes and the publisher's answer.
-- uses: wanted_archives
SELECT
    feed, date, path, force_fetch,
    mine.content AS local,
    coalesce(theirs.http_status, 404) AS answer,
    if(theirs.http_status = 200, coalesce(theirs.content, ''::BLOB), NULL) AS served
FROM wanted_archives
JOIN feed_runs USING (feed)
LEFT JOIN raw_archives AS mine USING (path)
LEFT JOIN remote_archives AS theirs USING (url)
