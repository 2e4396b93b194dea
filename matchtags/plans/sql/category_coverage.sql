-- The 12 categories seen in the most matches, then with the most mentions.
SELECT category, count(DISTINCT match_ref) AS n_matches, count(*) AS total
FROM category_mentions GROUP BY category
HAVING count(DISTINCT match_ref) > 0
ORDER BY n_matches DESC, total DESC, category LIMIT 12
