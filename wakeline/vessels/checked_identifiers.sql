-- Each id's class and its sound and unsound IMO numbers.
-- uses: broadcasts, identity_values
SELECT
    mmsi,
    CASE
        WHEN mmsi BETWEEN 200000000 AND 799999999 THEN 'ship'
        WHEN mmsi BETWEEN 2000000 AND 7999999 THEN 'shore'
        WHEN mmsi BETWEEN 982000000 AND 987999999 THEN 'tender'
        WHEN mmsi BETWEEN 992000000 AND 997999999 THEN 'aid'
        ELSE 'other'
    END AS id_class,
    list(if(sound, value, NULL)).list_distinct().list_sort() AS sound_imos,
    list(if(sound, NULL, value)).list_distinct().list_sort() AS unsound_imos
FROM (SELECT DISTINCT mmsi FROM broadcasts)
LEFT JOIN (FROM identity_values WHERE field = 'imo') USING (mmsi)
GROUP BY mmsi
