-- Mentions per phase and polarity of the first player by code point.
SELECT phase, polarity, count(*) AS n_mentions FROM player_mentions
WHERE phase IS NOT NULL AND player_name = (SELECT min(player_name) FROM player_mentions)
GROUP BY ALL
