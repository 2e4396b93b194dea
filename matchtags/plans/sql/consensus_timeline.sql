-- One vote per group for each match, minute and phase of the current uploads.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
balance AS (
  SELECT e.match_ref, l.minute, l.phase, e.analyst, sum(CASE l.polarity WHEN 'bom' THEN 1 ELSE -1 END) AS saldo
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1
  WHERE l.minute IS NOT NULL AND l.phase IS NOT NULL GROUP BY ALL
)
SELECT match_ref, minute, phase, count(*) AS n_groups,
       count(*) FILTER (WHERE saldo > 0) AS votes_bom, count(*) FILTER (WHERE saldo < 0) AS votes_mau,
       CASE sign(sum(sign(saldo))) WHEN 1 THEN 'bom' WHEN -1 THEN 'mau' END AS verdict
FROM balance GROUP BY match_ref, minute, phase
