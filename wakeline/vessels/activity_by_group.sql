-- Activity by day and vessel group, with totals.
-- uses: steps, registry
SELECT
    coalesce(day::VARCHAR, 'all') AS period,
    coalesce(registry.vessel_group, 'all') AS vessel_group,
    count(DISTINCT mmsi) AS n_vessels,
    count(*) AS n_fixes,
    sum(if(is_leg, step_m, 0)) AS distance_m,
    sum(if(is_leg AND sog >= 0.5, step_s, 0))::BIGINT AS underway_s
FROM steps JOIN registry USING (mmsi)
GROUP BY CUBE (day, registry.vessel_group)
HAVING n_fixes > 0
