-- Running category mentions per polarity: after all input, the counts over every mention.
SELECT polarity, category, count(*) AS n_mentions FROM category_mentions GROUP BY polarity, category
