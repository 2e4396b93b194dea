-- Moments per polarity, zone and phase.
SELECT polarity, zone, phase, count(*) AS n
FROM default_view WHERE zone IS NOT NULL AND phase IS NOT NULL
GROUP BY polarity, zone, phase
