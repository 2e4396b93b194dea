-- Dense match-by-phase grid of the share of good moments within each cell.
, cells AS (
  SELECT match_ref, phase, count(*) AS n, count(*) FILTER (WHERE polarity = 'bom') AS bom
  FROM default_view WHERE match_ref IS NOT NULL AND phase IS NOT NULL GROUP BY ALL
),
rows_ AS (SELECT DISTINCT match_ref FROM cells),
cols_ AS (SELECT DISTINCT phase FROM cells)
SELECT r.match_ref, c.phase, COALESCE(CAST(x.bom AS DOUBLE) / x.n * 100, 0.0) AS pct
FROM rows_ r CROSS JOIN cols_ c LEFT JOIN cells x ON x.match_ref = r.match_ref AND x.phase = c.phase
