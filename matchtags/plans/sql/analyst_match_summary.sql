-- Counts and the share of good as text per group, match, opponent, competition and result.
SELECT analyst, match_ref, adversario, competicao, resultado,
       count(*) AS total,
       count(*) FILTER (WHERE polarity = 'bom') AS bom,
       count(*) FILTER (WHERE polarity = 'mau') AS mau,
       printf('%.1f', round_even(CAST(count(*) FILTER (WHERE polarity = 'bom') AS DOUBLE) / count(*) * 100 * 10, 0) / 10) || '%' AS pct_bom_text
FROM default_view
WHERE analyst IS NOT NULL AND match_ref IS NOT NULL AND adversario IS NOT NULL AND competicao IS NOT NULL AND resultado IS NOT NULL
GROUP BY analyst, match_ref, adversario, competicao, resultado
