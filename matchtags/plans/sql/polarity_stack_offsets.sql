-- Stacked-bar segments per match label: bom from 0, mau from the bom count.
, c AS (
  SELECT jogo_label, count(*) FILTER (WHERE polarity = 'bom') AS bom, count(*) FILTER (WHERE polarity = 'mau') AS mau
  FROM default_view WHERE jogo_label IS NOT NULL GROUP BY jogo_label
)
SELECT jogo_label, 'bom' AS polarity, bom AS n, CAST(0 AS BIGINT) AS seg_start, bom AS seg_end FROM c
UNION ALL
SELECT jogo_label, 'mau', mau, bom, bom + mau FROM c
