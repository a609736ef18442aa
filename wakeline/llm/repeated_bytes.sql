-- Per document, the bytes under 50-byte strings that a smaller id has too, and the rest's digest.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents
),
suffixes AS (
    SELECT doc_id, place, content[place:place + 49] AS head
    FROM (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)
),
judged AS (
    SELECT *, octet_length(head) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY head) AS repeated
    FROM suffixes
),
covered AS (
    SELECT
        doc_id,
        place,
        hex(head[1:1]) AS byte,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
),
marked AS (
    SELECT
        *,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts
LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
