-- Every broadcast's name, IMO number and call sign, trimmed and in upper case.
-- uses: broadcasts
SELECT
    *,
    regexp_full_match(value, 'IMO[1-9][0-9]{6}')
        AND list_sum([(ascii(value[place]) - 48) * (11 - place) FOR place IN range(4, 10)]) % 10
            = ascii(value[10]) - 48 AS sound
FROM (
    SELECT
        mmsi,
        date,
        unnest(['vessel_name', 'imo', 'call_sign']) AS field,
        translate(
            trim(unnest([vessel_name, imo, call_sign]), ' '),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS value
    FROM broadcasts
)
WHERE value <> ''
