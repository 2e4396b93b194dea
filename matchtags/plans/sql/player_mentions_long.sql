-- Good and bad mentions of the 12 leaderboard players, two rows per player.
, board AS (
  SELECT player_name FROM player_mentions GROUP BY player_name ORDER BY count(*) DESC, player_name LIMIT 12
)
SELECT m.player_name, p.polarity, count(*) FILTER (WHERE m.polarity = p.polarity) AS n_mentions
FROM player_mentions m, (VALUES ('bom'), ('mau')) p(polarity)
WHERE m.player_name IN (SELECT player_name FROM board)
GROUP BY m.player_name, p.polarity
