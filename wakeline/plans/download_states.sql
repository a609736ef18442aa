-- Local archives compared with what is served now.
-- uses: local_and_served
SELECT
    feed, date, path,
    CASE
        WHEN served IS NULL THEN 'unavailable'
        WHEN served = local THEN 'same'
        WHEN starts_with(hex(served), hex(local)) THEN 'truncated'
        ELSE 'changed'
    END AS state,
    octet_length(local) AS local_bytes,
    octet_length(served) AS remote_bytes
FROM local_and_served
WHERE local IS NOT NULL
