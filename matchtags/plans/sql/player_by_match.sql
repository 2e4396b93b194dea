-- Mentions per match and polarity of the first player by code point.
SELECT match_ref, polarity, count(*) AS n_mentions FROM player_mentions
WHERE match_ref IS NOT NULL AND player_name = (SELECT min(player_name) FROM player_mentions)
GROUP BY ALL
