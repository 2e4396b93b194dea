-- Moments per match, minute and polarity.
SELECT match_ref, minute, polarity, count(*) AS n
FROM default_view WHERE match_ref IS NOT NULL AND minute IS NOT NULL
GROUP BY match_ref, minute, polarity
