-- The vessel-days that each lookup finds.
-- uses: vessel_days, identity_values
SELECT lookup_id, mmsi, date, message_count, first_timestamp, last_timestamp
FROM (
    SELECT lookup_id, mmsi, date
    FROM vessel_lookups
    JOIN vessel_days
        ON try_cast(regexp_extract(search_text, '^ *\+?(\d+)(\.0*)? *$', 1) AS INTEGER) = mmsi
    WHERE search_field = 'mmsi'
    UNION
    SELECT lookup_id, mmsi, date
    FROM vessel_lookups
    JOIN identity_values ON search_field = field AND value = translate(
        trim(search_text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
)
JOIN vessel_lookups USING (lookup_id)
JOIN vessel_days USING (mmsi, date)
WHERE (date >= start_date OR start_date IS NULL) AND (date <= end_date OR end_date IS NULL)
