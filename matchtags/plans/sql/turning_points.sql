-- Every minute of a match tried as a cut, over the single rows.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
clips AS (
  SELECT e.match_ref, l.minute, CASE l.polarity WHEN 'bom' THEN 100.0::DOUBLE ELSE 0 END AS good
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1 WHERE l.minute IS NOT NULL
),
minutes AS (SELECT DISTINCT match_ref, minute FROM clips),
cuts AS (
  SELECT m.match_ref, m.minute,
         count(*) FILTER (WHERE c.minute <= m.minute)::DOUBLE AS n1, count(*) FILTER (WHERE c.minute > m.minute)::DOUBLE AS n2,
         avg(good) FILTER (WHERE c.minute <= m.minute) AS pct_before, avg(good) FILTER (WHERE c.minute > m.minute) AS pct_after
  FROM minutes m JOIN clips c ON c.match_ref = m.match_ref GROUP BY m.match_ref, m.minute
),
scored AS (
  SELECT *, n1 * n2 / (n1 + n2) * (pct_before - pct_after) ^ 2 AS strength FROM cuts WHERE n2 > 0
),
best AS (SELECT *, max(strength) OVER (PARTITION BY match_ref) AS most FROM scored)
SELECT match_ref, minute, pct_before, pct_after, strength FROM best WHERE strength >= most * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY match_ref ORDER BY minute) = 1
