-- Moments per minute and polarity over all matches.
SELECT minute, polarity, count(*) AS n FROM default_view WHERE minute IS NOT NULL GROUP BY minute, polarity
