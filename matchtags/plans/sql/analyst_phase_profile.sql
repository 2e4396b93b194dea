-- Dense group-by-phase grid of each phase's share of the group's tags.
, cells AS (SELECT analyst, phase, count(*) AS n FROM default_view WHERE analyst IS NOT NULL AND phase IS NOT NULL GROUP BY ALL),
rows_ AS (SELECT analyst, sum(n) AS total FROM cells GROUP BY ALL),
cols_ AS (SELECT DISTINCT phase FROM cells)
SELECT r.analyst, c.phase, COALESCE(CAST(x.n AS DOUBLE) / r.total * 100, 0.0) AS pct
FROM rows_ r CROSS JOIN cols_ c LEFT JOIN cells x ON x.analyst = r.analyst AND x.phase = c.phase
