-- Rows and good minus bad per match in five-minute periods.
SELECT match_ref, floor(minute / 5) * 5 AS period_start, count(*) AS n,
       count(*) FILTER (WHERE polarity = 'bom') - count(*) FILTER (WHERE polarity = 'mau') AS saldo
FROM default_view WHERE match_ref IS NOT NULL AND minute IS NOT NULL
GROUP BY ALL
