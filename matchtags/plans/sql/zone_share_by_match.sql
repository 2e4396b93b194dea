-- Dense match-by-zone grid of each zone's share of the match's zoned moments.
, cells AS (SELECT match_ref, zone, count(*) AS n FROM default_view WHERE match_ref IS NOT NULL AND zone IS NOT NULL GROUP BY ALL),
rows_ AS (SELECT match_ref, sum(n) AS total FROM cells GROUP BY ALL),
cols_ AS (SELECT DISTINCT zone FROM cells)
SELECT r.match_ref, c.zone, COALESCE(CAST(x.n AS DOUBLE) / r.total * 100, 0.0) AS pct
FROM rows_ r CROSS JOIN cols_ c LEFT JOIN cells x ON x.match_ref = r.match_ref AND x.zone = c.zone
