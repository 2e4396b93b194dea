-- Good and bad mentions and the share of good per category.
SELECT category,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       count(*) FILTER (WHERE polarity IN ('bom', 'mau')) AS total,
       CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) FILTER (WHERE polarity IN ('bom', 'mau')) * 100 AS pct_bom
FROM category_mentions GROUP BY category
