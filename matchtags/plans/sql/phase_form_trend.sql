-- Share of good moments per phase and registered match, and its mean over the latest five matches.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
shares AS (
  SELECT l.phase, m.match_ref, m.kickoff_at, count(*) FILTER (WHERE l.polarity = 'bom') AS bom, count(*) AS total,
         CAST(count(*) FILTER (WHERE l.polarity = 'bom') AS DOUBLE) / count(*) * 100 AS pct_bom
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1 JOIN matches m ON m.match_ref = e.match_ref
  WHERE l.phase IS NOT NULL GROUP BY ALL
)
SELECT *, avg(pct_bom) OVER (PARTITION BY phase ORDER BY kickoff_at, match_ref ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_pct
FROM shares
