-- Step durations by the cell in which the step starts.
-- uses: steps
SELECT
    floor(prev.latitude * 8)::INTEGER AS cell_row,
    floor(prev.longitude * 8)::INTEGER AS cell_col,
    count(*) AS n_steps,
    count(DISTINCT mmsi) AS n_vessels,
    list(step_s ORDER BY step_s)[(count(*) + 1) // 2] AS median_s,
    list(step_s ORDER BY step_s)[(19 * count(*) + 19) // 20] AS p95_s,
    count(*) FILTER (step_s > 1800) AS n_long
FROM steps
WHERE step_s IS NOT NULL
GROUP BY ALL
