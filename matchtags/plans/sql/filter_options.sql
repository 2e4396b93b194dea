-- Values offered by each filter.
SELECT DISTINCT facet, value FROM (
  SELECT 'analyst' AS facet, analyst AS value FROM loaded
  UNION ALL SELECT 'jogo_label', jogo_label FROM loaded
  UNION ALL SELECT 'phase', phase FROM loaded
  UNION ALL SELECT 'player', player_name FROM player_mentions
  UNION ALL SELECT 'match_ref', match_ref FROM default_view
  UNION ALL SELECT 'priority', priority FROM default_view
) WHERE value IS NOT NULL
