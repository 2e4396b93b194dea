-- Running good minus bad per minute: after all input, equal to the batch report.
SELECT minute, count(*) FILTER (WHERE polarity = 'bom') - count(*) FILTER (WHERE polarity = 'mau') AS saldo
FROM default_view WHERE minute IS NOT NULL GROUP BY minute
