-- Every clip compared with every other clip of its match and phase.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
clips AS (
  SELECT DISTINCT e.match_ref, e.analyst, l.minute, l.phase
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1
  WHERE l.minute IS NOT NULL AND l.phase IS NOT NULL
),
groups AS (SELECT match_ref, list(DISTINCT analyst) AS everyone FROM clips GROUP BY match_ref HAVING count(DISTINCT analyst) > 1),
seen AS (
  SELECT a.match_ref, a.minute, a.phase, list_sort(list(DISTINCT b.analyst)) AS seen_by
  FROM clips a JOIN clips b ON a.match_ref = b.match_ref AND a.phase = b.phase AND b.minute BETWEEN a.minute - 1 AND a.minute + 1
  GROUP BY a.match_ref, a.minute, a.phase
)
SELECT match_ref, minute, phase, seen_by, list_sort(list_filter(everyone, lambda g: NOT list_contains(seen_by, g))) AS missed_by
FROM seen JOIN groups USING (match_ref)
