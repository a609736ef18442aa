-- Legs by the day and cell of their start, vessel group and mode, with their cubed share of speed.
-- uses: resting_steps, registry
WITH legs AS (
    SELECT *, if(still, NULL, step_m / step_s) AS speed FROM resting_steps WHERE is_leg
),
full_speeds AS (
    SELECT mmsi, list(speed ORDER BY speed)[(19 * count(*) + 19) // 20] AS full_speed
    FROM legs WHERE NOT still GROUP BY mmsi
)
SELECT
    prev.timestamp::DATE AS day,
    floor(prev.latitude * 8)::INTEGER AS cell_row,
    floor(prev.longitude * 8)::INTEGER AS cell_col,
    vessel_group,
    CASE WHEN NOT still THEN 'underway' WHEN 'port' IN kinds THEN 'berth' ELSE 'idle' END AS mode,
    count(DISTINCT mmsi) AS n_vessels,
    sum(step_s)::BIGINT AS duration_s,
    sum(step_m) AS distance_m,
    sum(if(NOT still AND full_speed > 0, step_s * least(1, (speed / full_speed) ** 3), 0))
        AS full_load_s
FROM legs
JOIN registry USING (mmsi)
LEFT JOIN full_speeds USING (mmsi)
GROUP BY 1, 2, 3, 4, 5
