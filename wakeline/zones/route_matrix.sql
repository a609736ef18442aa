-- Voyages between each ordered pair of ports.
-- uses: voyages
SELECT
    from_zone, to_zone, count(*) AS n_voyages, count(DISTINCT mmsi) AS n_vessels,
    min(passage_s) AS fastest_s, median(passage_s)::DOUBLE AS median_s
FROM voyages
GROUP BY ALL
