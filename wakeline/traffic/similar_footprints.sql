-- All pairs of vessels that share half of their joint cells.
-- uses: fixes
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY mmsi) AS n_cells
    FROM (
        SELECT DISTINCT mmsi, floor(latitude * 16) AS y, floor(longitude * 16) AS x FROM fixes
        WHERE sog >= 3
    )
    QUALIFY n_cells >= 10
)
SELECT
    a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.n_cells AS n_cells_a, b.n_cells AS n_cells_b,
    count(*) AS n_shared,
    n_shared / (n_cells_a + n_cells_b - n_shared) AS similarity
FROM cells AS a JOIN cells AS b USING (y, x)
WHERE a.mmsi < b.mmsi
GROUP BY 1, 2, 3, 4
HAVING similarity >= 0.5
