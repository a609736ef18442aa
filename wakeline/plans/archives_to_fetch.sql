-- The wanted archives that are missing or forced.
-- uses: wanted_archives
SELECT feed, date, url, path, if(content IS NULL, 'missing', 'forced') AS reason
FROM wanted_archives
JOIN feed_runs USING (feed)
LEFT JOIN raw_archives USING (path)
WHERE content IS NULL OR force_fetch
