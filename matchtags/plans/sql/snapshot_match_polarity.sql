-- Good and bad moments per match over the default view of each group's current upload.
, current_ids AS (
  SELECT export_id FROM (
    SELECT export_id, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
    FROM exports
  ) WHERE r = 1
)
SELECT jogo_label, match_ref,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       count(*) AS total,
       CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) * 100 AS pct_bom
FROM default_view
WHERE export_id IN (SELECT export_id FROM current_ids) AND match_ref IS NOT NULL
GROUP BY jogo_label, match_ref
