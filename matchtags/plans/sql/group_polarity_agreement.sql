-- Each group's share of good moments per (match, phase) against the other groups' share, current uploads only.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
own AS (
  SELECT e.match_ref, l.phase, e.analyst, count(*) AS n, count(*) FILTER (WHERE l.polarity = 'bom') AS bom
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1
  WHERE l.phase IS NOT NULL GROUP BY ALL
),
tot AS (SELECT match_ref, phase, sum(n) AS n_all, sum(bom) AS bom_all, count(*) AS groups FROM own GROUP BY ALL)
SELECT o.match_ref, o.phase, o.analyst, o.n,
       CAST(o.bom AS DOUBLE) / o.n * 100 AS pct_bom,
       CAST(t.n_all - o.n AS BIGINT) AS n_others,
       CAST(t.bom_all - o.bom AS DOUBLE) / (t.n_all - o.n) * 100 AS pct_bom_others,
       CAST(o.bom AS DOUBLE) / o.n * 100 - CAST(t.bom_all - o.bom AS DOUBLE) / (t.n_all - o.n) * 100 AS diff_pp
FROM own o JOIN tot t ON t.match_ref = o.match_ref AND t.phase = o.phase
WHERE t.groups > 1
