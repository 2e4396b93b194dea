-- The 10 most mentioned qualifiers within each polarity, ties to the first by code point.
SELECT polarity, qualifier, n_mentions FROM (
  SELECT polarity, qualifier, count(*) AS n_mentions,
         row_number() OVER (PARTITION BY polarity ORDER BY count(*) DESC, qualifier) AS r
  FROM qualifier_mentions GROUP BY polarity, qualifier
) WHERE r <= 10
