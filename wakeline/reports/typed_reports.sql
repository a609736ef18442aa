-- Every raw report, as the struct `raw`, beside its typed values.
WITH read AS (
    SELECT
        raw,
        CASE WHEN regexp_full_match(mmsi, ' *\+?[0-9]+(\.0*)? *')
             THEN try_cast(regexp_extract(mmsi, '[0-9]+') AS INTEGER) END AS id,
        coalesce(
            nullif(replace(regexp_extract(source_file, '\d{4}_\d\d_\d\d'), '_', '-'), ''),
            regexp_extract(source_file, '\d{4}-\d\d-\d\d')
        ) AS day_text,
        regexp_extract(base_date_time, '^ *(\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?) *$', 1)
            AS time_text,
        [
            CASE WHEN regexp_full_match(text,
                '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *')
                 THEN try_cast(trim(text) AS DOUBLE) END
            FOR text IN [latitude, longitude, sog, cog, heading, vessel_type, status, length, width,
                draft, cargo]
        ] AS number
    FROM raw_reports AS raw
)
SELECT
    raw,
    id AS mmsi,
    CASE WHEN day_text NOT LIKE '0000%' THEN try_cast(day_text AS DATE) END AS date,
    raw.base_date_time AS base_date_time,
    number[1] AS latitude,
    number[2] AS longitude,
    number[3] AS sog,
    number[4] AS cog,
    number[5] AS heading,
    raw.vessel_name AS vessel_name,
    raw.imo AS imo,
    raw.call_sign AS call_sign,
    try_cast(round(number[6]) AS INTEGER) AS vessel_type,
    try_cast(round(number[7]) AS INTEGER) AS status,
    number[8] AS length,
    number[9] AS width,
    number[10] AS draft,
    try_cast(round(number[11]) AS INTEGER) AS cargo,
    raw.transceiver AS transceiver,
    CASE WHEN time_text NOT LIKE '0000%'
         THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS timestamp
FROM read
