-- Matches, good and bad moments per competicao.
SELECT competicao, count(DISTINCT match_ref) AS n_matches,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       count(*) FILTER (WHERE polarity IN ('bom', 'mau')) AS total,
       CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) FILTER (WHERE polarity IN ('bom', 'mau')) * 100 AS pct_bom
FROM default_view WHERE competicao IS NOT NULL GROUP BY competicao
