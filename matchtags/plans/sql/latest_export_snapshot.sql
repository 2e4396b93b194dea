-- Loaded rows of each group's current upload per match.
, ranked AS (
  SELECT export_id, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
)
SELECT * FROM loaded WHERE export_id IN (SELECT export_id FROM ranked WHERE r = 1)
