-- Current snapshot with group and match from the upload log and match details from the register.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
corrected AS (
  SELECT l.* REPLACE (
    e.analyst AS analyst, e.match_ref AS match_ref,
    CASE WHEN m.match_ref IS NULL THEN l.adversario ELSE m.adversario END AS adversario,
    CASE WHEN m.match_ref IS NULL THEN l.competicao ELSE m.competicao END AS competicao,
    coalesce(m.resultado, l.resultado) AS resultado)
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1 LEFT JOIN matches m ON m.match_ref = e.match_ref
)
SELECT * REPLACE (match_ref || ' vs ' || adversario AS jogo_label) FROM corrected
