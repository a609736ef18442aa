-- The convertible archives, numbered within their year folder.
SELECT
    path,
    split_part(path, '/', 1) AS feed,
    try_cast(split_part(path, '/', 3) AS INTEGER) AS year,
    split_part(path, '/', 4) AS file_name,
    octet_length(content) AS size_bytes,
    row_number() OVER (PARTITION BY feed, year ORDER BY file_name)::INTEGER AS position
FROM raw_archives
WHERE regexp_full_match(path, '[^/]+/raw/\d{4}/[^/]*\.(zip|zst)')
