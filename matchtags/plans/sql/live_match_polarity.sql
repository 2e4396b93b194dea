-- Running good and bad counts per match: after all input, equal to the batch report.
SELECT jogo_label, match_ref,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       count(*) FILTER (WHERE polarity IN ('bom', 'mau')) AS total,
       CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) FILTER (WHERE polarity IN ('bom', 'mau')) * 100 AS pct_bom
FROM default_view
WHERE jogo_label IS NOT NULL AND match_ref IS NOT NULL
GROUP BY jogo_label, match_ref
