-- Headline indicator cards as display text.
, k AS (
  SELECT count(*) AS n_total,
         count(*) FILTER (WHERE polarity = 'bom') AS n_bom,
         count(*) FILTER (WHERE polarity = 'mau') AS n_mau,
         CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) * 100 END AS pct_bom,
         CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE polarity = 'mau') AS DOUBLE) / count(*) * 100 END AS pct_mau,
         count(DISTINCT match_ref) AS n_matches,
         (SELECT count(DISTINCT player_name) FROM player_mentions) AS n_players,
         avg(duration_sec) AS avg_duration_sec
  FROM default_view
)
SELECT CAST(n_total AS VARCHAR) AS total_text,
       CAST(n_bom AS VARCHAR) || ' (' || CAST(CAST(round_even(pct_bom, 0) AS BIGINT) AS VARCHAR) || '%)' AS bom_text,
       CAST(n_mau AS VARCHAR) || ' (' || CAST(CAST(round_even(pct_mau, 0) AS BIGINT) AS VARCHAR) || '%)' AS mau_text,
       CAST(n_matches AS VARCHAR) AS matches_text,
       CAST(n_players AS VARCHAR) AS players_text,
       CAST(CAST(round_even(avg_duration_sec, 0) AS BIGINT) AS VARCHAR) || 's' AS duration_text
FROM k
