-- Qualifier mentions per phase and polarity.
SELECT phase, qualifier, polarity, count(*) AS n_mentions FROM qualifier_mentions WHERE phase IS NOT NULL GROUP BY ALL
