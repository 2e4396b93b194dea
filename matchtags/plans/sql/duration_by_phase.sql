-- Clips, timed clips, mean and longest clip length per phase.
SELECT phase, count(*) AS n_clips, count(duration_sec) AS n_timed, avg(duration_sec) AS avg_duration_sec, max(duration_sec) AS max_duration_sec
FROM default_view WHERE phase IS NOT NULL GROUP BY phase
