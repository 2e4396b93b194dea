-- Categories holding at least one percent of all mentions, with exact counts.
SELECT category, count(*) AS approx_mentions FROM category_mentions GROUP BY category
HAVING count(*) >= 0.01 * (SELECT count(*) FROM category_mentions)
