-- The 12 most mentioned players with good and bad mentions and the share of bad.
SELECT player_name,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       count(*) FILTER (WHERE polarity IN ('bom', 'mau')) AS total,
       CAST(count(*) FILTER (WHERE polarity = 'mau') AS DOUBLE) / count(*) FILTER (WHERE polarity IN ('bom', 'mau')) AS ratio_mau
FROM player_mentions GROUP BY player_name
ORDER BY total DESC, player_name LIMIT 12
