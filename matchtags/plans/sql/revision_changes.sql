-- Each corrected re-export against the upload just before it for the same group and match.
, stats AS (SELECT export_id, count(*) AS n_rows, count(*) FILTER (WHERE polarity = 'bom') AS n_bom FROM loaded GROUP BY export_id),
u AS (
  SELECT e.export_id, e.analyst, e.match_ref, e.revision, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_bom, 0) AS n_bom,
         lag(e.export_id) OVER w AS prev_export_id, lag(coalesce(s.n_rows, 0)) OVER w AS rows_before, lag(coalesce(s.n_bom, 0)) OVER w AS bom_before
  FROM exports e LEFT JOIN stats s ON s.export_id = e.export_id
  WINDOW w AS (PARTITION BY e.analyst, e.match_ref ORDER BY e.revision, e.uploaded_at, e.export_id)
)
SELECT export_id, prev_export_id, analyst, match_ref, rows_before, n_rows AS rows_after, bom_before, n_bom AS bom_after
FROM u WHERE revision > 1
