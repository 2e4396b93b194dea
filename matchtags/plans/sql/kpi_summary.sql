-- Headline indicators of the default view.
SELECT count(*) AS n_total,
       count(*) FILTER (WHERE polarity = 'bom') AS n_bom,
       count(*) FILTER (WHERE polarity = 'mau') AS n_mau,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) * 100 END AS pct_bom,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE polarity = 'mau') AS DOUBLE) / count(*) * 100 END AS pct_mau,
       count(DISTINCT match_ref) AS n_matches,
       (SELECT count(DISTINCT player_name) FROM player_mentions) AS n_players,
       avg(duration_sec) AS avg_duration_sec
FROM default_view
