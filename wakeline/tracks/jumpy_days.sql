-- Vessel-days with many impossible jumps.
-- uses: steps
SELECT
    mmsi, day, count(step_s) AS n_steps,
    count(*) FILTER (jump) AS n_jumps, max(step_m) FILTER (jump) AS longest_jump_m
FROM (SELECT *, step_m > 5000 AND step_m / step_s > 50 AS jump FROM steps)
GROUP BY ALL
HAVING n_jumps >= 5 AND 5 * n_jumps >= n_steps
