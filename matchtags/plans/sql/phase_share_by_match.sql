-- Dense match-by-phase grid of each phase's share of the match's moments.
, cells AS (SELECT match_ref, phase, count(*) AS n FROM default_view WHERE match_ref IS NOT NULL AND phase IS NOT NULL GROUP BY ALL),
rows_ AS (SELECT match_ref, sum(n) AS total FROM cells GROUP BY ALL),
cols_ AS (SELECT DISTINCT phase FROM cells)
SELECT r.match_ref, c.phase, COALESCE(CAST(x.n AS DOUBLE) / r.total * 100, 0.0) AS pct
FROM rows_ r CROSS JOIN cols_ c LEFT JOIN cells x ON x.match_ref = r.match_ref AND x.phase = c.phase
