-- Mentions per match and polarity of the 10 most mentioned players.
, top10 AS (SELECT player_name FROM player_mentions GROUP BY player_name ORDER BY count(*) DESC, player_name LIMIT 10)
SELECT player_name, match_ref, polarity, count(*) AS n_mentions
FROM player_mentions WHERE match_ref IS NOT NULL AND player_name IN (SELECT player_name FROM top10)
GROUP BY ALL
