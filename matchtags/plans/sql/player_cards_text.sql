-- Indicator cards of the first player by code point as display text.
, s AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE polarity = 'bom') AS bom,
         count(*) FILTER (WHERE polarity = 'mau') AS mau
  FROM player_mentions WHERE player_name = (SELECT min(player_name) FROM player_mentions)
)
SELECT CAST(total AS VARCHAR) AS total_text,
       CASE WHEN total = 0 THEN '—' ELSE CAST(bom AS VARCHAR) || ' (' || CAST(CAST(round_even(CAST(bom AS DOUBLE) / total * 100, 0) AS BIGINT) AS VARCHAR) || '%)' END AS bom_text,
       CASE WHEN total = 0 THEN '—' ELSE CAST(mau AS VARCHAR) || ' (' || CAST(CAST(round_even(CAST(mau AS DOUBLE) / total * 100, 0) AS BIGINT) AS VARCHAR) || '%)' END AS mau_text
FROM s
