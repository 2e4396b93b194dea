-- The 10 most mentioned categories within each polarity, ties to the first by code point.
SELECT polarity, category, n_mentions FROM (
  SELECT polarity, category, count(*) AS n_mentions,
         row_number() OVER (PARTITION BY polarity ORDER BY count(*) DESC, category) AS r
  FROM category_mentions GROUP BY polarity, category
) WHERE r <= 10
