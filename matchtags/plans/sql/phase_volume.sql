-- Good and bad moments per phase, zeros included.
SELECT phase, p.polarity, count(v.polarity) FILTER (WHERE v.polarity = p.polarity) AS n
FROM default_view v, (VALUES ('bom'), ('mau')) p(polarity)
WHERE phase IS NOT NULL
GROUP BY phase, p.polarity
