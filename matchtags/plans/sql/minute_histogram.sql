-- Moments per minute bin and polarity; at most about 15 equal-width bins from the data range.
, m AS (SELECT minute, polarity FROM default_view WHERE minute IS NOT NULL),
b AS (SELECT min(minute) AS lo, max(minute) AS hi FROM m),
s AS (
  SELECT lo, hi,
         CASE WHEN hi > lo THEN
           list_filter(list_transform([1.0, 2.0, 5.0, 10.0], lambda k: pow(10.0, floor(log10((hi - lo) / 15.0))) * k),
                       lambda c: (hi - lo) / c <= 15.0)[1]
         ELSE 1.0 END AS step
  FROM b
),
e AS (
  SELECT floor(lo / step) * step AS start, step,
         greatest(CAST(round((ceil(hi / step) * step - floor(lo / step) * step) / step) AS BIGINT), 1) AS nbins
  FROM s
)
SELECT e.start + x.i * e.step AS bin_start, e.start + (x.i + 1) * e.step AS bin_end, x.polarity, count(*) AS n
FROM (SELECT m.polarity, least(CAST(floor((m.minute - e.start) / e.step) AS BIGINT), e.nbins - 1) AS i FROM m, e) x, e
GROUP BY ALL
