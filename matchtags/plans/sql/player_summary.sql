-- Indicators of the first player by code point.
, chosen AS (SELECT * FROM player_mentions WHERE player_name = (SELECT min(player_name) FROM player_mentions))
SELECT count(*) AS total,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / nullif(count(*), 0) * 100 AS pct_bom,
       CAST(count(*) FILTER (WHERE polarity = 'mau') AS DOUBLE) / nullif(count(*), 0) * 100 AS pct_mau
FROM chosen
