-- Every row compared with the later rows of its upload.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY analyst, match_ref ORDER BY revision DESC, uploaded_at DESC, export_id DESC) AS r
  FROM exports
),
clips AS (
  SELECT row_number() OVER () AS id, l.export_id, l.minute, l.phase, l.polarity
  FROM loaded l JOIN ranked e ON e.export_id = l.export_id AND e.r = 1
  WHERE l.minute IS NOT NULL AND l.phase IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.id, a.phase, a.polarity, b.phase AS next_phase, b.polarity AS next_polarity
  FROM clips a JOIN clips b ON a.export_id = b.export_id AND b.minute > a.minute AND b.minute <= a.minute + 2
),
followed AS (SELECT phase, polarity, next_phase, next_polarity, count(*) AS n_followed FROM pairs GROUP BY ALL),
usual AS (SELECT next_phase, next_polarity, count(*) * 100.0::DOUBLE / (SELECT count(*) FROM clips) AS pct_usual FROM pairs GROUP BY ALL),
kinds AS (SELECT phase, polarity, count(*) AS n_moments FROM clips GROUP BY ALL)
SELECT phase, polarity, next_phase, next_polarity, n_moments, n_followed,
       n_followed * 100.0::DOUBLE / n_moments AS pct_followed, pct_usual
FROM followed JOIN kinds USING (phase, polarity) JOIN usual USING (next_phase, next_polarity)
