-- Current-format rows and good rows per UTC hour of tagging time.
SELECT time_bucket(INTERVAL 1 HOUR, tagged_at) AS window_start, count(*) AS n_rows, count(*) FILTER (WHERE polarity = 'bom') AS n_bom
FROM loaded WHERE tagged_at IS NOT NULL GROUP BY ALL
