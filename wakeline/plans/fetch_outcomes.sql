-- What a fetch does for each wanted day, and the file that it leaves.
-- uses: local_and_served
SELECT
    feed, date, path,
    CASE
        WHEN local IS NOT NULL AND NOT force_fetch THEN 'skipped'
        WHEN answer = 200 THEN 'downloaded'
        ELSE 'failed'
    END AS outcome,
    if(outcome = 'skipped', NULL, answer) AS http_status,
    octet_length(if(outcome = 'downloaded', served, local)) AS size_bytes,
    sha256(if(outcome = 'downloaded', served, local)) AS sha256
FROM local_and_served
