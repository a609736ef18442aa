-- The fixes that lie on a leg, with the number of their track.
-- uses: steps
SELECT *, (count(*) FILTER (NOT is_leg) OVER (PARTITION BY mmsi ORDER BY timestamp))::INTEGER
    AS track_no
FROM (FROM steps QUALIFY is_leg OR lead(is_leg) OVER (PARTITION BY mmsi ORDER BY timestamp))
