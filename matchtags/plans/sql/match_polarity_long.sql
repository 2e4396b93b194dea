-- Two rows per match label, bom and mau, zero counts included.
SELECT jogo_label, p.polarity, count(v.polarity) FILTER (WHERE v.polarity = p.polarity) AS n
FROM default_view v, (VALUES ('bom'), ('mau')) p(polarity)
WHERE jogo_label IS NOT NULL
GROUP BY jogo_label, p.polarity
