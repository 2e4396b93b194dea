-- Each group's share of good tags against the share over all groups.
, overall AS (SELECT CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) * 100 AS overall_pct_bom FROM default_view)
SELECT analyst, total, bom, pct_bom, overall_pct_bom, pct_bom - overall_pct_bom AS diff_pp
FROM (
  SELECT analyst, count(*) AS total, count(*) FILTER (WHERE polarity = 'bom') AS bom,
         CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) * 100 AS pct_bom
  FROM default_view WHERE analyst IS NOT NULL GROUP BY analyst
), overall
