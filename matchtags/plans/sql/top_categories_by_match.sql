-- Mentions per match of the overall top 8 categories, under every label of the match.
, top8 AS (SELECT category FROM category_mentions GROUP BY category ORDER BY count(*) DESC, category LIMIT 8),
per_match AS (
  SELECT match_ref, category, count(*) AS n FROM category_mentions
  WHERE match_ref IS NOT NULL AND category IN (SELECT category FROM top8) GROUP BY ALL
),
labels AS (SELECT DISTINCT match_ref, jogo_label FROM default_view WHERE match_ref IS NOT NULL AND jogo_label IS NOT NULL)
SELECT p.match_ref, p.category, p.n, l.jogo_label FROM per_match p JOIN labels l ON l.match_ref = p.match_ref
